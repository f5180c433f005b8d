-- Audit rows of a backfill of 2025-01-25..2025-02-28 into a table preloaded with 2025-02-01..2025-02-03.
-- Days resolve in ascending order: a day loads when its shard exists and no loaded row carries that
-- event date yet; loading a shard adds every event date its rows carry.
WITH RECURSIVE ev AS (
  SELECT dataset_name, table_name,
         CAST(try_strptime(regexp_extract(table_name, '(\d{8})$', 1), '%Y%m%d') AS DATE) AS shard_day,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_day
  FROM web_events
),
carried AS (
  SELECT shard_day, coalesce(list(DISTINCT event_day) FILTER (WHERE event_day IS NOT NULL), []) AS dates
  FROM ev WHERE shard_day IS NOT NULL GROUP BY shard_day
),
preload(day, loaded) AS (
  SELECT DATE '2025-01-31', CAST([] AS DATE[])
  UNION ALL
  SELECT CAST(p.day + 1 AS DATE),
         CASE WHEN c.shard_day IS NOT NULL AND NOT list_contains(p.loaded, CAST(p.day + 1 AS DATE))
              THEN list_concat(p.loaded, c.dates) ELSE p.loaded END
  FROM preload p LEFT JOIN carried c ON c.shard_day = CAST(p.day + 1 AS DATE)
  WHERE p.day < DATE '2025-02-03'
),
run(day, loaded, is_load) AS (
  SELECT DATE '2025-01-24', (SELECT loaded FROM preload WHERE day = DATE '2025-02-03'), false
  UNION ALL
  SELECT CAST(r.day + 1 AS DATE),
         CASE WHEN c.shard_day IS NOT NULL AND NOT list_contains(r.loaded, CAST(r.day + 1 AS DATE))
              THEN list_concat(r.loaded, c.dates) ELSE r.loaded END,
         c.shard_day IS NOT NULL AND NOT list_contains(r.loaded, CAST(r.day + 1 AS DATE))
  FROM run r LEFT JOIN carried c ON c.shard_day = CAST(r.day + 1 AS DATE)
  WHERE r.day < DATE '2025-02-28'
),
per_dataset AS (
  SELECT shard_day, dataset_name, table_name, count(*) AS n FROM ev GROUP BY ALL
)
SELECT r.day AS run_date, d.dataset_name, d.table_name, 'SUCCESS' AS status,
       CAST(sum(d.n) OVER (PARTITION BY r.day) AS BIGINT) AS day_rows
FROM run r JOIN per_dataset d ON d.shard_day = r.day
WHERE r.is_load
UNION ALL
SELECT day, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'SKIPPED', CAST(0 AS BIGINT)
FROM run WHERE NOT is_load AND day >= DATE '2025-01-25'
