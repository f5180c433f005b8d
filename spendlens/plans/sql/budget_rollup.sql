-- Item budgets carried forward over 2024-12 .. 2025-03 (report date 2025-03-01).
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS report_month
  FROM range(DATE '2024-12-01', DATE '2025-03-02', INTERVAL 1 MONTH) AS t(m)
),
ranked AS (
  SELECT h.*, m.report_month AS target_month,
         row_number() OVER (PARTITION BY h.id, m.report_month ORDER BY h.report_month DESC) AS rn
  FROM item_history h JOIN months m ON h.report_month <= m.report_month
)
SELECT id, client_name, cg_id, monthly_ad_budget, fb_monthly_ad_budget, google_monthly_ad_budget,
       updated_at, extracted_at, target_month AS report_month
FROM ranked WHERE rn = 1
