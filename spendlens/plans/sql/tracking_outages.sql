-- Runs of calendar days with spend around them but no event of the client's property.
WITH spend AS (
  SELECT cgid, day, sum(spend) AS spend FROM (
    SELECT cgid, date_spend AS day, total_spend AS spend FROM (SELECT DISTINCT * EXCLUDE (client_name) FROM meta_ads_daily_latest)
    UNION ALL SELECT cg_id, date_spend, google_ads_actual_spend FROM google_daily_spend
  ) GROUP BY cgid, day HAVING sum(spend) > 0
),
seen AS (
  SELECT DISTINCT regexp_extract(dataset_name, 'analytics_(.*)$', 1) AS property_id, CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day FROM web_events
),
calendar AS (
  SELECT cg_id AS cgid, ga4_property_id AS property_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT cgid, min(day) AS first, max(day) AS last FROM spend GROUP BY cgid) s JOIN current_clients c ON c.cg_id = s.cgid
  WHERE ga4_property_id <> ''
),
silent AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY cgid ORDER BY day) AS INTEGER) AS run
  FROM calendar ANTI JOIN seen USING (property_id, day)
)
SELECT cgid, property_id, min(day) AS first_date, max(day) AS last_date, count(*) AS silent_days, count(spend) AS spend_days, sum(spend) AS spend,
       (SELECT min(day) FROM seen n WHERE n.property_id = s.property_id AND n.day > max(s.day)) AS resumed_on
FROM silent s LEFT JOIN spend USING (cgid, day)
GROUP BY cgid, property_id, run HAVING count(spend) > 0
