-- Daily Google cost, impressions and clicks per client, campaign and ad group.
WITH pairs AS (
  SELECT DISTINCT cg_id, google_ad_id, replace(google_ad_id, '-', '') AS account_key
  FROM client_mapping WHERE cg_id IS NOT NULL AND google_ad_id IS NOT NULL
),
owners AS (
  SELECT account_key, count(DISTINCT cg_id) > 1 AS shared FROM pairs GROUP BY account_key
),
claims AS (
  SELECT p.cg_id, p.account_key, o.shared FROM pairs p JOIN owners o USING (account_key)
),
rows AS (
  SELECT c.cg_id, s.*
  FROM google_ad_stats s
  LEFT JOIN claims c ON CAST(s.customer_id AS VARCHAR) = c.account_key
   AND (NOT c.shared OR starts_with(s.campaign_name, c.cg_id) OR s.campaign_name IS NULL OR s.campaign_name = '')
),
agg AS (
  SELECT cg_id, customer_id, segments_date, campaign_id, campaign_name, ad_group_name,
         sum(metrics_cost_micros) / 1e6 AS cost,
         CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
         CAST(sum(metrics_clicks) AS BIGINT) AS clicks
  FROM rows GROUP BY ALL
)
SELECT *, CASE WHEN clicks = 0 THEN NULL ELSE cost / clicks END AS avg_cpc,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr
FROM agg
