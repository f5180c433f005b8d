-- Charged spend per channel and month, split into what the reports leave out, and what they count again.
WITH charged AS (
  SELECT 'meta' AS channel, date_trunc('month', date_start) AS month, CAST(coalesce(spend, 0) AS DECIMAL(20, 2)) AS spend,
         nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), '') IS NULL AS unclaimed, coalesce(impressions, 0) <= 0 AS unseen
  FROM ad_insights WHERE date_start >= DATE '2024-11-01'
  QUALIFY row_number() OVER (
    PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start
    ORDER BY extracted_at DESC, ad_insights.spend DESC NULLS LAST, impressions DESC NULLS LAST, campaign_name DESC NULLS LAST
  ) = 1
  UNION ALL
  SELECT 'google', date_trunc('month', segments_date), CAST(metrics_cost_micros AS DECIMAL(20, 0)) / 1000000,
         NOT EXISTS (
           SELECT 1 FROM client_mapping m
           WHERE m.cg_id IS NOT NULL AND replace(m.google_ad_id, '-', '') = CAST(g.customer_id AS VARCHAR)
             AND (coalesce(g.campaign_name, '') = '' OR starts_with(g.campaign_name, m.cg_id)
                  OR (SELECT count(DISTINCT o.cg_id) FROM client_mapping o WHERE replace(o.google_ad_id, '-', '') = CAST(g.customer_id AS VARCHAR)) = 1)
         ), false
  FROM (SELECT DISTINCT * FROM google_ad_stats) g
),
months AS (
  SELECT channel, month, round(sum(spend), 2) AS charged, round(coalesce(sum(spend) FILTER (unclaimed), 0), 2) AS unclaimed,
         round(coalesce(sum(spend) FILTER (unseen AND NOT unclaimed), 0), 2) AS excluded
  FROM charged GROUP BY channel, month
),
reported AS (
  SELECT 'meta' AS channel, report_month AS month, sum(total_spend) AS spend FROM meta_ads_daily GROUP BY report_month
  UNION ALL
  SELECT 'google', report_month, sum(google_ads_actual_spend) FROM google_daily_spend GROUP BY report_month
)
SELECT m.channel, CAST(m.month AS DATE) AS report_month, CAST(charged AS DOUBLE) AS charged_spend, CAST(unclaimed AS DOUBLE) AS unclaimed_spend,
       CAST(excluded AS DOUBLE) AS excluded_spend,
       round(round(coalesce(r.spend, 0), 2) - charged + unclaimed + excluded, 2) AS repeated_spend, round(coalesce(r.spend, 0), 2) AS reported_spend
FROM months m LEFT JOIN reported r ON r.channel = m.channel AND r.month = m.month
