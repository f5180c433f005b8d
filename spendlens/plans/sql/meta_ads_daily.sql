-- meta_ads_daily: Meta spend per client key, account, ids, trimmed names and day (report date 2025-03-01).
WITH src AS (
  SELECT table_suffix, account_id, account_name, campaign_id, campaign_name, adset_id, adset_name,
         ad_id, ad_name, date_start, extracted_at,
         coalesce(spend, 0) AS spend, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(reach, 0) AS reach, coalesce(unique_clicks, 0) AS unique_clicks
  FROM ad_insights
  WHERE date_start >= DATE '2024-11-01'
),
keyed AS (
  SELECT *, nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), '') AS cgid
  FROM src WHERE impressions > 0
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start, spend, impressions, clicks, reach, unique_clicks ORDER BY extracted_at DESC, campaign_name DESC NULLS LAST, adset_name DESC NULLS LAST, ad_name DESC NULLS LAST, account_name DESC NULLS LAST, table_suffix DESC NULLS LAST) AS rn
    FROM keyed WHERE cgid IS NOT NULL
  ) WHERE rn = 1
),
daily AS (
  SELECT cgid, account_id, account_name, campaign_id, regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS campaign_name,
         adset_id, regexp_replace(adset_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS adset_name, ad_id, regexp_replace(ad_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS ad_name,
         date_start AS date_spend,
         CAST(sum(CAST(spend AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend,
         CAST(sum(impressions) AS BIGINT) AS total_impressions,
         CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(reach) AS BIGINT) AS total_reach,
         CAST(sum(unique_clicks) AS BIGINT) AS total_unique_clicks,
         max(table_suffix) AS table_suffix
  FROM kept
  GROUP BY ALL
),
names AS (
  SELECT DISTINCT cg_id AS cgid, client_name FROM client_mapping WHERE cg_id IS NOT NULL
)
SELECT d.cgid, account_id, account_name, n.client_name, campaign_id, campaign_name, adset_id, adset_name,
       ad_id, ad_name, CAST(date_trunc('month', date_spend) AS DATE) AS report_month, date_spend,
       total_spend, total_impressions, total_clicks,
       CASE WHEN total_clicks = 0 THEN NULL ELSE total_spend / total_clicks END AS avg_cpc,
       CASE WHEN total_impressions = 0 THEN NULL ELSE total_spend / total_impressions * 1000 END AS avg_cpm,
       CASE WHEN total_impressions = 0 THEN NULL ELSE total_clicks / total_impressions * 100 END AS avg_ctr,
       total_reach, total_unique_clicks, DATE '2025-03-01' AS row_added_date, table_suffix
FROM daily d LEFT JOIN names n ON d.cgid = n.cgid
