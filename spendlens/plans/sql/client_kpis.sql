-- Meta lead and spend KPIs per client key as of 2025-02-28.
WITH r AS (
  SELECT cgid, client_name, report_date,
         subscribe_survey_meta_ghl + subscribe_form_meta_ghl + subscribe_chat_fbfunnel_ghl AS leads,
         CAST(total_spend AS DECIMAL(20, 2)) AS spend
  FROM meta_spend_leads WHERE cgid IS NOT NULL
),
w AS (
  SELECT * FROM (VALUES
    ('d2', DATE '2025-02-27', DATE '2025-02-28'),
    ('d7', DATE '2025-02-22', DATE '2025-02-28'),
    ('d30', DATE '2025-01-30', DATE '2025-02-28'),
    ('mtd', DATE '2025-02-01', DATE '2025-02-28'),
    ('lm', DATE '2025-01-01', DATE '2025-01-31')) t(w, lo, hi)
),
g AS (
  SELECT w.w, r.cgid, r.client_name, sum(r.leads) AS leads, sum(r.spend) AS spend
  FROM r JOIN w ON r.report_date BETWEEN w.lo AND w.hi
  GROUP BY ALL
),
pick AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY w, cgid ORDER BY client_name) AS rn FROM g) WHERE rn = 1
),
k AS (
  SELECT cgid,
         CAST(coalesce(max(leads) FILTER (WHERE w = 'd2'), 0) AS BIGINT) AS l2,
         CAST(coalesce(max(leads) FILTER (WHERE w = 'd7'), 0) AS BIGINT) AS l7,
         CAST(coalesce(max(leads) FILTER (WHERE w = 'd30'), 0) AS BIGINT) AS l30,
         CAST(coalesce(max(spend) FILTER (WHERE w = 'd7'), 0) AS DOUBLE) AS s7,
         CAST(coalesce(max(spend) FILTER (WHERE w = 'd30'), 0) AS DOUBLE) AS s30,
         CAST(coalesce(max(spend) FILTER (WHERE w = 'mtd'), 0) AS DOUBLE) AS smtd,
         CAST(coalesce(max(spend) FILTER (WHERE w = 'lm'), 0) AS DOUBLE) AS slm
  FROM pick GROUP BY cgid
)
SELECT cgid, DATE '2025-02-28' AS as_of_date, l2 AS fb_leads_2_days, l7 AS fb_leads_7_days, l30 AS fb_leads_30_days,
       CASE WHEN l7 > 0 THEN round_even(s7 / l7, 2) ELSE 0 END AS fb_cpl_7_days,
       CASE WHEN l30 > 0 THEN round_even(s30 / l30, 2) ELSE 0 END AS fb_cpl_30_days,
       smtd AS fb_mtd_spend, slm AS fb_last_month_spend, s30 AS fb_spend_30_days
FROM k
