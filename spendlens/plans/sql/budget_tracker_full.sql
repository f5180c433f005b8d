-- Daily Meta and Google spend beside each client's monthly budgets, with data-status flags.
WITH meta AS (
  SELECT cgid, date_spend, CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) AS meta_actual_spend,
         max(client_name) AS meta_client_name
  FROM meta_ads_daily GROUP BY cgid, date_spend
),
spend AS (
  SELECT coalesce(m.cgid, g.cg_id) AS cg_id, coalesce(m.date_spend, g.date_spend) AS date_spend,
         m.meta_client_name, m.meta_actual_spend, g.google_ads_actual_spend
  FROM meta m FULL OUTER JOIN google_daily_spend g ON lower(m.cgid) = lower(g.cg_id) AND m.date_spend = g.date_spend
),
budgets AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cg_id, report_month_date
                                 ORDER BY updated_at DESC NULLS LAST, extracted_at DESC, id ASC) AS rn
    FROM client_mapping WHERE cg_id IS NOT NULL
  ) WHERE rn = 1
),
j AS (
  SELECT s.*, CAST(date_trunc('month', s.date_spend) AS DATE) AS s_month, s.date_spend IS NOT NULL AS has_spend,
         b.cg_id AS b_cg_id, b.report_month_date AS b_month, b.client_name AS b_client_name,
         b.updated_at AS monday_updated_at, b.extracted_at AS monday_extracted_at,
         b.fb_monthly_ad_budget, b.monthly_ad_budget, b.google_monthly_ad_budget
  FROM spend s FULL OUTER JOIN budgets b
    ON lower(s.cg_id) = lower(b.cg_id) AND CAST(date_trunc('month', s.date_spend) AS DATE) = b.report_month_date
)
SELECT coalesce(cg_id, b_cg_id) AS cg_id,
       coalesce(b_client_name, meta_client_name, 'Unknown') AS client_name,
       monday_updated_at, monday_extracted_at,
       coalesce(s_month, b_month) AS report_month,
       coalesce(date_spend, b_month) AS date_spend,
       coalesce(fb_monthly_ad_budget, 0) AS fb_monthly_ad_budget,
       coalesce(monthly_ad_budget, 0) AS monthly_ad_budget,
       coalesce(google_monthly_ad_budget, 0) AS google_monthly_ad_budget,
       coalesce(meta_actual_spend, 0) AS meta_actual_spend,
       coalesce(google_ads_actual_spend, 0) AS google_ads_actual_spend,
       CASE WHEN coalesce(meta_actual_spend, 0) > 0 OR coalesce(google_ads_actual_spend, 0) > 0 THEN 'Data Present'
            WHEN coalesce(has_spend, false) THEN 'Spend Data Missing'
            ELSE 'No Spend Data' END AS data_status,
       CASE WHEN NOT coalesce(has_spend, false) THEN 'CGID Missing in Spend Data' END AS debug_cgid_issue,
       CAST(NULL AS VARCHAR) AS debug_date_spend_issue
FROM j
