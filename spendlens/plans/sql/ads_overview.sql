-- Three trailing months of ad totals per zero-stripped client key, account and day, plus agency rows.
WITH rows AS (
  SELECT *, nullif(regexp_extract(campaign_name, '^CG[0-9]+'), '') AS raw_key
  FROM ad_insights
  WHERE date_start BETWEEN DATE '2024-12-01' AND DATE '2025-03-01'
),
client AS (
  SELECT 'CG' || CAST(TRY_CAST(substr(raw_key, 3) AS BIGINT) AS VARCHAR) AS client_key,
         account_id, account_name, date_start AS report_date,
         sum(CAST(spend AS DECIMAL(20, 2))) AS spend,
         CAST(sum(impressions) AS BIGINT) AS total_impressions,
         CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(reach) AS BIGINT) AS total_reach,
         CAST(sum(unique_clicks) AS BIGINT) AS total_unique_clicks
  FROM rows WHERE raw_key IS NOT NULL
  GROUP BY ALL
  HAVING coalesce(sum(impressions), 0) <> 0
),
both_levels AS (
  SELECT 'Client' AS level, * FROM client
  UNION ALL
  SELECT 'Agency', NULL, NULL, NULL, report_date, sum(spend), CAST(sum(total_impressions) AS BIGINT),
         CAST(sum(total_clicks) AS BIGINT), CAST(sum(total_reach) AS BIGINT), CAST(sum(total_unique_clicks) AS BIGINT)
  FROM client GROUP BY report_date
)
SELECT level, client_key, account_id, account_name, report_date, CAST(spend AS DOUBLE) AS total_spend,
       total_impressions, total_clicks, total_reach, total_unique_clicks,
       CASE WHEN total_clicks = 0 THEN NULL ELSE CAST(spend AS DOUBLE) / total_clicks END AS avg_cpc,
       CASE WHEN total_impressions = 0 THEN NULL ELSE CAST(spend AS DOUBLE) / total_impressions * 1000 END AS avg_cpm,
       CASE WHEN total_impressions = 0 THEN NULL ELSE total_clicks / total_impressions * 100 END AS avg_ctr
FROM both_levels
