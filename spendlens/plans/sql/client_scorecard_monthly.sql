-- Monthly scorecard per zero-stripped client key; every total is looked up for its own month.
WITH clients AS (
  SELECT *, replace(google_ad_id, '-', '') AS account FROM (
    SELECT 'CG' || regexp_extract(nullif(regexp_extract(upper(regexp_replace(cg_id, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), ''), '^CG0*([0-9]+)$', 1) AS cgid, report_month_date AS month, * FROM client_mapping
  ) WHERE cgid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cgid, month ORDER BY extracted_at DESC, id) = 1
),
days AS (
  SELECT 'CG' || regexp_extract(nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), ''), '^CG0*([0-9]+)$', 1) AS cgid, date_trunc('month', date_start) AS month, coalesce(spend, 0) AS spend
  FROM ad_insights WHERE nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), '') IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start ORDER BY extracted_at DESC, coalesce(ad_insights.spend, 0) DESC,
      coalesce(impressions, 0) DESC, coalesce(clicks, 0) DESC, coalesce(reach, 0) DESC, coalesce(unique_clicks, 0) DESC,
      campaign_name DESC, adset_name DESC NULLS LAST, ad_name DESC NULLS LAST, table_suffix DESC NULLS LAST
  ) = 1
),
web AS (
  SELECT regexp_extract(dataset_name, 'analytics_(.*)$', 1) AS property_id, date_trunc('month', try_strptime(event_date, '%Y%m%d')) AS month,
         count(*) FILTER (event_name IN ('subscribe_survey_meta_ghl', 'subscribe_form_meta_ghl', 'subscribe_chat_fbfunnel_ghl')) AS meta_leads,
         count(*) FILTER (event_name IN ('subscribe_survey_google_ghl', 'subscribe_form_google_ghl')) AS google_leads,
         count(*) FILTER (event_name = 'subscribe_appt_booked_ghl') AS booked,
         count(*) FILTER (event_name = 'appt_show_ghl') AS shown
  FROM web_events GROUP BY 1, 2
),
totals AS (
  SELECT c.cgid, c.month, c.client_name, c.monthly_ad_budget, c.fb_monthly_ad_budget, c.google_monthly_ad_budget,
         coalesce((SELECT CAST(sum(CAST(spend AS DECIMAL(20, 2))) AS DOUBLE) FROM days d WHERE d.cgid = c.cgid AND d.month = c.month), 0) AS meta_spend,
         coalesce((SELECT sum(metrics_cost_micros) / 1e6 FROM google_ad_stats g
                   WHERE CAST(g.customer_id AS VARCHAR) = c.account AND date_trunc('month', segments_date) = c.month
                     AND ((SELECT count(*) FROM clients o WHERE o.account = c.account AND o.month = c.month) = 1
                          OR coalesce(campaign_name, '') = '' OR 'CG' || regexp_extract(nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), ''), '^CG0*([0-9]+)$', 1) = c.cgid)), 0) AS google_spend,
         coalesce(meta_leads, 0) AS meta_leads, coalesce(google_leads, 0) AS google_leads, coalesce(booked, 0) AS booked, coalesce(shown, 0) AS shown,
         coalesce((SELECT sum(CALL_CLICKS) FROM location_daily l WHERE l.location_id = c.gmb_location_id AND date_trunc('month', date) = c.month), 0) AS call_clicks,
         coalesce((SELECT sum(WEBSITE_CLICKS) FROM location_daily l WHERE l.location_id = c.gmb_location_id AND date_trunc('month', date) = c.month), 0) AS website_clicks,
         coalesce((SELECT sum(BUSINESS_DIRECTION_REQUESTS) FROM location_daily l WHERE l.location_id = c.gmb_location_id AND date_trunc('month', date) = c.month), 0) AS direction_requests
  FROM clients c LEFT JOIN web w ON w.property_id = c.ga4_property_id AND w.month = c.month
)
SELECT cgid, CAST(month AS DATE) AS report_month, client_name, monthly_ad_budget, fb_monthly_ad_budget, google_monthly_ad_budget,
       meta_spend, google_spend, meta_leads, google_leads,
       CASE WHEN meta_leads = 0 THEN 0 ELSE meta_spend / meta_leads END AS meta_cpl,
       CASE WHEN google_leads = 0 THEN 0 ELSE google_spend / google_leads END AS google_cpl,
       booked, shown, CAST(call_clicks AS BIGINT) AS call_clicks, CAST(website_clicks AS BIGINT) AS website_clicks,
       CAST(direction_requests AS BIGINT) AS direction_requests
FROM totals
