-- Daily Google spend per client key; a shared ads account splits by campaign-name prefix.
WITH pairs AS (
  SELECT DISTINCT cg_id, google_ad_id, replace(google_ad_id, '-', '') AS account_key
  FROM client_mapping WHERE cg_id IS NOT NULL AND google_ad_id IS NOT NULL
),
owners AS (
  SELECT account_key, count(DISTINCT cg_id) > 1 AS shared FROM pairs GROUP BY account_key
),
rows AS (
  SELECT p.cg_id, s.segments_date, s.metrics_cost_micros
  FROM google_ad_stats s
  JOIN pairs p ON CAST(s.customer_id AS VARCHAR) = p.account_key
  JOIN owners o ON o.account_key = p.account_key
  WHERE NOT o.shared OR starts_with(s.campaign_name, p.cg_id) OR s.campaign_name IS NULL OR s.campaign_name = ''
)
SELECT cg_id, CAST(date_trunc('month', segments_date) AS DATE) AS report_month, segments_date AS date_spend,
       sum(metrics_cost_micros) / 1e6 AS google_ads_actual_spend
FROM rows GROUP BY cg_id, segments_date
