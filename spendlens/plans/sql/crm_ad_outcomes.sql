-- Outcomes and spend per recorded ad id; those without an id share one row.
WITH hooks AS (
  SELECT nullif(ad_id, '') AS ad_id, event_name FROM (SELECT DISTINCT * FROM crm_webhooks)
),
days AS (
  SELECT nullif(ad_id, '') AS ad_id, campaign_id, coalesce(spend, 0) AS spend FROM ad_insights
  QUALIFY row_number() OVER (
    PARTITION BY account_id, campaign_id, adset_id, ad_insights.ad_id, date_start ORDER BY extracted_at DESC, ad_insights.spend DESC NULLS LAST
  ) = 1
),
ids AS (SELECT ad_id FROM hooks UNION SELECT ad_id FROM days),
outcomes AS (
  SELECT ad_id,
         count(*) FILTER (event_name = 'subscribe_appt_booked_ghl') AS booked,
         count(*) FILTER (event_name = 'appt_show_ghl') AS shown,
         count(*) FILTER (event_name = 'appt_noshow_ghl') AS no_show,
         count(*) FILTER (event_name = 'appt_cancelled_ghl') AS cancelled,
         count(*) FILTER (starts_with(event_name, 'subscribe_') AND event_name <> 'subscribe_appt_booked_ghl') AS leads
  FROM hooks GROUP BY ad_id
),
spent AS (
  SELECT ad_id, max(campaign_id) AS campaign_id, CAST(sum(CAST(spend AS DECIMAL(20, 2))) AS DOUBLE) AS spend FROM days GROUP BY ad_id
)
SELECT i.ad_id, campaign_id, coalesce(spend, 0) AS spend, coalesce(leads, 0) AS leads, coalesce(booked, 0) AS booked,
       coalesce(shown, 0) AS shown, coalesce(no_show, 0) AS no_show, coalesce(cancelled, 0) AS cancelled,
       CASE WHEN coalesce(leads, 0) = 0 THEN 0 ELSE coalesce(spend, 0) / leads END AS cost_per_lead,
       CASE WHEN coalesce(shown, 0) = 0 THEN 0 ELSE coalesce(spend, 0) / shown END AS cost_per_show
FROM ids i
LEFT JOIN outcomes o ON o.ad_id IS NOT DISTINCT FROM i.ad_id
LEFT JOIN spent s ON s.ad_id IS NOT DISTINCT FROM i.ad_id
