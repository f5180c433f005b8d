-- One row per exported shard with its row count and extent.
SELECT dataset_name, table_name,
       nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
       CAST(try_strptime(regexp_extract(table_name, '([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS shard_date,
       CAST(count(*) AS BIGINT) AS rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       CAST(min(try_strptime(event_date, '%Y%m%d')) AS DATE) AS first_event_date,
       CAST(max(try_strptime(event_date, '%Y%m%d')) AS DATE) AS last_event_date
FROM web_events GROUP BY dataset_name, table_name
