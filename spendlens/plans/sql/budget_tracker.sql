-- Monthly budgets beside daily raw Meta spend (three trailing months) and Google spend.
WITH meta AS (
  SELECT nullif(regexp_extract(campaign_name, '^CG[0-9]+'), '') AS cgid, date_start AS date_spend,
         CAST(sum(CAST(spend AS DECIMAL(20, 2))) AS DOUBLE) AS meta_actual_spend
  FROM ad_insights
  WHERE date_start BETWEEN DATE '2024-12-01' AND DATE '2025-03-01' AND regexp_extract(campaign_name, '^CG[0-9]+') <> ''
  GROUP BY ALL
),
spend AS (
  SELECT coalesce(m.cgid, g.cg_id) AS cg_id, coalesce(m.date_spend, g.date_spend) AS date_spend,
         m.meta_actual_spend, g.google_ads_actual_spend,
         CAST(date_trunc('month', coalesce(m.date_spend, g.date_spend)) AS DATE) AS s_month
  FROM meta m FULL OUTER JOIN google_daily_spend g ON lower(m.cgid) = lower(g.cg_id) AND m.date_spend = g.date_spend
),
candidates AS (
  SELECT cg_id, CAST(strptime(report_month || '-01', '%Y-%m-%d') AS DATE) AS b_month, client_name, updated_at,
         extracted_at, id, monthly_ad_budget, fb_monthly_ad_budget, google_monthly_ad_budget, 1 AS is_real
  FROM budget_rollup WHERE cg_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT cg_id, s_month, CAST(NULL AS VARCHAR), CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ),
         CAST(NULL AS VARCHAR), 0, 0, 0, 0
  FROM spend
),
budgets AS (
  SELECT * FROM (
    SELECT *, lower(cg_id) AS b_key,
           row_number() OVER (PARTITION BY lower(cg_id), b_month
                              ORDER BY is_real DESC, updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST,
                                       id ASC NULLS LAST, cg_id ASC) AS rn
    FROM candidates
  ) WHERE rn = 1
)
SELECT coalesce(s.cg_id, b.cg_id) AS cg_id, b.client_name, b.updated_at AS monday_updated_at,
       b.extracted_at AS monday_extracted_at, coalesce(s.s_month, b.b_month) AS report_month, s.date_spend,
       CAST(coalesce(b.fb_monthly_ad_budget, 0) AS BIGINT) AS fb_monthly_ad_budget,
       CAST(coalesce(b.monthly_ad_budget, 0) AS BIGINT) AS monthly_ad_budget,
       CAST(coalesce(b.google_monthly_ad_budget, 0) AS BIGINT) AS google_monthly_ad_budget,
       coalesce(s.meta_actual_spend, 0) AS meta_actual_spend,
       coalesce(s.google_ads_actual_spend, 0) AS google_ads_actual_spend,
       CASE WHEN coalesce(s.meta_actual_spend, 0) > 0 OR coalesce(s.google_ads_actual_spend, 0) > 0 THEN 'Data Present'
            WHEN s.date_spend IS NOT NULL THEN 'Spend Data Missing'
            ELSE 'No Spend Data' END AS data_status
FROM spend s FULL OUTER JOIN budgets b ON lower(s.cg_id) = b.b_key AND s.s_month = b.b_month
