-- Shards whose first rows landed after the day their daily load would run.
WITH s AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(try_strptime(regexp_extract(table_name, '([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS shard_date,
         min(landed_at) AS landed_at, CAST(count(*) AS BIGINT) AS rows
  FROM web_events GROUP BY dataset_name, table_name
)
SELECT property_id, shard_date, landed_at,
       CAST(date_diff('day', shard_date + 1, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late, rows
FROM s WHERE date_diff('day', shard_date + 1, CAST(timezone('UTC', landed_at) AS DATE)) > 0
