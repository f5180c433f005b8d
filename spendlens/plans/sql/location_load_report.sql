-- Per verified location: rows written by the load, or why none were.
WITH written AS (SELECT location_id, count(*) AS n FROM location_metrics GROUP BY location_id),
seen AS (
  SELECT location_id, bool_or(coalesce(len(multiDailyMetricTimeSeries), 0) > 0) AS has_data
  FROM listing_responses GROUP BY location_id
)
SELECT e.location_id, CAST(coalesce(w.n, 0) AS BIGINT) AS rows_written,
       CASE WHEN coalesce(w.n, 0) > 0 THEN 'success'
            WHEN NOT coalesce(s.has_data, false) THEN 'No performance data'
            ELSE 'Insert failed' END AS status
FROM eligible_locations e LEFT JOIN written w ON e.location_id = w.location_id
LEFT JOIN seen s ON e.location_id = s.location_id
