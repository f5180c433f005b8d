-- Shards loaded by the second guarded run: shards with no row landed by 2025-01-15, whose
-- property and shard day the first run did not load.
WITH ev AS (
  SELECT *, nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(try_strptime(regexp_extract(table_name, '([0-9]{8})$', 1), '%Y%m%d') AS DATE) AS shard_date
  FROM web_events
),
first_run AS (
  SELECT DISTINCT property_id, shard_date FROM ev
  WHERE landed_at <= TIMESTAMPTZ '2025-01-15 00:00:00+00' AND property_id IS NOT NULL AND shard_date IS NOT NULL
)
SELECT property_id, shard_date, CAST(count(*) AS BIGINT) AS rows_loaded
FROM ev
WHERE NOT EXISTS (SELECT 1 FROM first_run f WHERE f.property_id = ev.property_id AND f.shard_date = ev.shard_date)
GROUP BY dataset_name, table_name, property_id, shard_date
