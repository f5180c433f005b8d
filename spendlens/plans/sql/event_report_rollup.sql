-- Report rows of three trailing months per property, stream, client and event, plus agency rows.
WITH client AS (
  SELECT property_id, streamName AS stream_name,
         nullif(regexp_extract(streamName, '^([^-\s]*)', 1), '') AS cgid,
         eventName AS event_name, startDate AS event_date,
         CAST(sum(eventCount) AS BIGINT) AS total_event_count,
         CAST(sum(sessions) AS BIGINT) AS total_sessions,
         CAST(sum(totalUsers) AS BIGINT) AS total_users,
         CAST(sum(activeUsers) AS BIGINT) AS total_active_users,
         avg(eventCountPerUser) AS avg_event_count_per_user
  FROM event_reports
  WHERE startDate BETWEEN DATE '2024-12-01' AND DATE '2025-03-01'
  GROUP BY ALL
),
both_levels AS (
  SELECT *, 'Client' AS level FROM client
  UNION ALL
  SELECT NULL, NULL, NULL, event_name, event_date,
         CAST(sum(total_event_count) AS BIGINT), CAST(sum(total_sessions) AS BIGINT),
         CAST(sum(total_users) AS BIGINT), CAST(sum(total_active_users) AS BIGINT),
         avg(avg_event_count_per_user), 'Agency'
  FROM client GROUP BY event_name, event_date
)
SELECT property_id, stream_name, cgid, event_name, CAST(date_trunc('month', event_date) AS DATE) AS report_month,
       event_date, total_event_count, total_sessions, total_users, total_active_users, avg_event_count_per_user, level
FROM both_levels
