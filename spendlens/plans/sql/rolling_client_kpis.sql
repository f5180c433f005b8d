-- Trailing 7- and 30-day Meta leads, spend and cost per lead per client and day.
WITH d AS (
  SELECT cgid, report_date,
         sum(subscribe_survey_meta_ghl + subscribe_form_meta_ghl + subscribe_chat_fbfunnel_ghl) AS leads,
         sum(CAST(total_spend AS DECIMAL(20, 2))) AS spend
  FROM meta_spend_leads WHERE cgid IS NOT NULL GROUP BY ALL
),
cal AS (
  SELECT cgid, CAST(unnest(range(DATE '2024-12-01', DATE '2025-03-01', INTERVAL 1 DAY)) AS DATE) AS report_date
  FROM (SELECT DISTINCT cgid FROM meta_spend_leads WHERE cgid IS NOT NULL)
),
r AS (
  SELECT c.cgid, c.report_date,
         CAST(coalesce(sum(d.leads) FILTER (WHERE d.report_date >= c.report_date - 6), 0) AS BIGINT) AS leads_7d,
         CAST(coalesce(sum(d.spend) FILTER (WHERE d.report_date >= c.report_date - 6), 0) AS DOUBLE) AS spend_7d,
         CAST(coalesce(sum(d.leads), 0) AS BIGINT) AS leads_30d,
         CAST(coalesce(sum(d.spend), 0) AS DOUBLE) AS spend_30d
  FROM cal c LEFT JOIN d ON d.cgid = c.cgid AND d.report_date BETWEEN c.report_date - 29 AND c.report_date
  GROUP BY c.cgid, c.report_date
)
SELECT cgid, report_date, leads_7d, spend_7d, CASE WHEN leads_7d > 0 THEN round_even(spend_7d / leads_7d, 2) ELSE 0 END AS cpl_7d,
       leads_30d, spend_30d, CASE WHEN leads_30d > 0 THEN round_even(spend_30d / leads_30d, 2) ELSE 0 END AS cpl_30d
FROM r
