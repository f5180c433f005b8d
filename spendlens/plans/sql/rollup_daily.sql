-- Rows the daily load of 2025-03-01 appends to an empty event table: shard events_20250228.
SELECT *, nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
       CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date_as_date
FROM web_events WHERE table_name = 'events_20250228'
