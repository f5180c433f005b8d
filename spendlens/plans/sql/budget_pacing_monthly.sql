-- Monthly spend of both channels against the month's budget per client.
WITH g AS (
  SELECT cg_id, report_month, max(monthly_ad_budget) AS monthly_ad_budget,
         max(fb_monthly_ad_budget) AS fb_monthly_ad_budget, max(google_monthly_ad_budget) AS google_monthly_ad_budget,
         CAST(sum(CAST(meta_actual_spend AS DECIMAL(20, 2))) AS DOUBLE) AS meta_spend,
         sum(google_ads_actual_spend) AS google_spend,
         CAST(count_if(meta_actual_spend > 0 OR google_ads_actual_spend > 0) AS BIGINT) AS spend_days
  FROM budget_tracker_full GROUP BY cg_id, report_month
)
SELECT cg_id, report_month, monthly_ad_budget, fb_monthly_ad_budget, google_monthly_ad_budget, meta_spend, google_spend,
       meta_spend + google_spend AS total_spend,
       CASE WHEN monthly_ad_budget = 0 THEN NULL ELSE (meta_spend + google_spend) / monthly_ad_budget * 100 END AS budget_used_pct,
       spend_days
FROM g
