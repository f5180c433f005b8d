-- Per client and day: report-based leads and appointments beside ad totals (stream keys read zero-stripped).
WITH cl AS (
  SELECT * REPLACE (coalesce('CG' || CAST(TRY_CAST(substr(nullif(regexp_extract(upper(regexp_replace(cgid, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), ''), 3) AS BIGINT) AS VARCHAR), cgid) AS cgid) FROM event_report_rollup WHERE level = 'Client' AND cgid IS NOT NULL
),
ads AS (SELECT * FROM ads_overview WHERE level = 'Client' AND client_key IS NOT NULL),
leads AS (
  SELECT cgid, event_date AS report_date, sum(total_event_count) AS total_leads, sum(total_sessions) AS total_sessions,
         sum(total_users) AS total_users, sum(total_active_users) AS total_active_users,
         avg(avg_event_count_per_user) AS avg_event_count_per_user
  FROM cl WHERE event_name IN ('subscribe_survey_meta_ghl', 'subscribe_form_meta_ghl', 'subscribe_form_google_ghl', 'subscribe_survey_google_ghl')
  GROUP BY ALL
),
appts AS (
  SELECT cgid, event_date AS report_date,
         sum(CASE WHEN event_name = 'subscribe_appt_request_gtm' THEN total_event_count ELSE 0 END) AS appt_request_gtm_count,
         sum(CASE WHEN event_name = 'subscribe_appt_booked_ghl' THEN total_event_count ELSE 0 END) AS appt_booked_ghl_count
  FROM cl WHERE event_name IN ('subscribe_appt_request_gtm', 'subscribe_appt_booked_ghl')
  GROUP BY ALL
),
ad_days AS (
  SELECT client_key AS cgid, report_date, max(account_name) AS account_name, sum(total_spend) AS total_spend,
         sum(total_impressions) AS total_impressions, sum(total_clicks) AS total_clicks, avg(avg_cpc) AS avg_cpc,
         avg(avg_cpm) AS avg_cpm, avg(avg_ctr) AS avg_ctr, sum(total_reach) AS total_reach,
         sum(total_unique_clicks) AS total_unique_clicks
  FROM ads GROUP BY ALL
),
streams AS (SELECT cgid, max(stream_name) AS stream, max(property_id) AS property_id FROM cl GROUP BY cgid),
accounts AS (SELECT client_key AS cgid, max(account_name) AS account FROM ads WHERE account_name IS NOT NULL GROUP BY 1),
spine AS (
  SELECT cgid, event_date AS report_date FROM cl
  UNION
  SELECT client_key, report_date FROM ads
)
SELECT st.property_id, coalesce(st.stream, 'Not fetched') AS stream_name, coalesce(d.account_name, ac.account) AS account_name,
       s.cgid,
       CASE WHEN l.total_leads IS NOT NULL OR p.appt_booked_ghl_count IS NOT NULL OR d.total_spend IS NOT NULL
            THEN CAST(date_trunc('month', s.report_date) AS DATE) END AS report_month,
       s.report_date, l.total_leads, p.appt_request_gtm_count, p.appt_booked_ghl_count, l.total_sessions, l.total_users,
       l.total_active_users, l.avg_event_count_per_user, d.total_spend, d.total_impressions, d.total_clicks,
       d.avg_cpc, d.avg_cpm, d.avg_ctr, d.total_reach, d.total_unique_clicks
FROM spine s
LEFT JOIN leads l ON s.cgid = l.cgid AND s.report_date = l.report_date
LEFT JOIN appts p ON s.cgid = p.cgid AND s.report_date = p.report_date
LEFT JOIN ad_days d ON s.cgid = d.cgid AND s.report_date = d.report_date
LEFT JOIN streams st ON s.cgid = st.cgid
LEFT JOIN accounts ac ON s.cgid = ac.cgid
