-- Monthly appointment funnel per client key (mapping of 2025-03).
WITH dim AS (
  SELECT DISTINCT ga4_property_id AS property_id, cg_id FROM client_mapping
  WHERE report_month = '2025-03' AND ga4_property_id IS NOT NULL AND cg_id IS NOT NULL
),
ev AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(date_trunc('month', try_strptime(event_date, '%Y%m%d')) AS DATE) AS report_month, event_name
  FROM web_events
  WHERE event_name IN ('subscribe_appt_booked_ghl', 'appt_show_ghl', 'appt_noshow_ghl', 'appt_cancelled_ghl')
    AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
),
g AS (
  SELECT d.cg_id, e.report_month,
         CAST(count_if(event_name = 'subscribe_appt_booked_ghl') AS BIGINT) AS booked,
         CAST(count_if(event_name = 'appt_show_ghl') AS BIGINT) AS shown,
         CAST(count_if(event_name = 'appt_noshow_ghl') AS BIGINT) AS no_show,
         CAST(count_if(event_name = 'appt_cancelled_ghl') AS BIGINT) AS cancelled
  FROM ev e JOIN dim d ON e.property_id = d.property_id GROUP BY ALL
)
SELECT *, CASE WHEN booked = 0 THEN NULL ELSE shown / booked END AS show_rate FROM g
