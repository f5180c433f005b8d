-- Google Ads spend beside the 22 CRM lead counts per client, day, campaign, ad group, ad and source.
WITH pairs AS (
  SELECT DISTINCT cg_id, google_ad_id, replace(google_ad_id, '-', '') AS account_key
  FROM client_mapping WHERE cg_id IS NOT NULL AND google_ad_id IS NOT NULL
),
owners AS (
  SELECT account_key, count(DISTINCT cg_id) > 1 AS shared FROM pairs GROUP BY account_key
),
client_shared AS (
  SELECT p.cg_id, bool_or(o.shared) AS shared FROM pairs p JOIN owners o USING (account_key) GROUP BY p.cg_id
),
dim AS (
  SELECT cg_id, ga4_property_id AS property_id, client_name, google_monthly_ad_budget FROM current_clients
),
ev AS (
  SELECT d.cg_id, d.client_name, d.google_monthly_ad_budget,
         CAST(try_strptime(w.event_date, '%Y%m%d') AS DATE) AS report_date,
         w.collected_traffic_source.manual_campaign_id AS campaign_id,
         w.collected_traffic_source.manual_campaign_name AS campaign_name,
         w.collected_traffic_source.manual_content AS ad_group_name,
         w.collected_traffic_source.manual_source AS source,
         w.event_name, coalesce(cs.shared, false) AS shared
  FROM web_events w
  LEFT JOIN dim d ON nullif(regexp_extract(w.dataset_name, 'analytics_(.*)$', 1), '') = d.property_id
  LEFT JOIN client_shared cs ON cs.cg_id = d.cg_id
  WHERE try_strptime(w.event_date, '%Y%m%d') IS NOT NULL
),
e AS (
  SELECT cg_id, client_name, google_monthly_ad_budget, report_date, campaign_id, campaign_name, ad_group_name, source,
         CAST(count_if(event_name = 'subscribe_survey_meta_ghl') AS BIGINT) AS subscribe_survey_meta_ghl,
         CAST(count_if(event_name = 'subscribe_form_meta_ghl') AS BIGINT) AS subscribe_form_meta_ghl,
         CAST(count_if(event_name = 'subscribe_form_google_ghl') AS BIGINT) AS subscribe_form_google_ghl,
         CAST(count_if(event_name = 'subscribe_survey_google_ghl') AS BIGINT) AS subscribe_survey_google_ghl,
         CAST(count_if(event_name = 'subscribe_call_meta_ghl') AS BIGINT) AS subscribe_call_meta_ghl,
         CAST(count_if(event_name = 'subscribe_call_google_ghl') AS BIGINT) AS subscribe_call_google_ghl,
         CAST(count_if(event_name = 'subscribe_call_citations_ghl') AS BIGINT) AS subscribe_call_citations_ghl,
         CAST(count_if(event_name = 'subscribe_call_website_ghl') AS BIGINT) AS subscribe_call_website_ghl,
         CAST(count_if(event_name = 'subscribe_call_press_ghl') AS BIGINT) AS subscribe_call_press_ghl,
         CAST(count_if(event_name = 'subscribe_call_gbp_ghl') AS BIGINT) AS subscribe_call_gbp_ghl,
         CAST(count_if(event_name = 'subscribe_call_main_ghl') AS BIGINT) AS subscribe_call_main_ghl,
         CAST(count_if(event_name = 'subscribe_call_seo_ghl') AS BIGINT) AS subscribe_call_seo_ghl,
         CAST(count_if(event_name = 'subscribe_fb_messenger_ghl') AS BIGINT) AS subscribe_fb_messenger_ghl,
         CAST(count_if(event_name = 'subscribe_ig_messenger_ghl') AS BIGINT) AS subscribe_ig_messenger_ghl,
         CAST(count_if(event_name = 'subscribe_appt_booked_ghl') AS BIGINT) AS subscribe_appt_booked_ghl,
         CAST(count_if(event_name = 'subscribe_form_website_ghl') AS BIGINT) AS subscribe_form_website_ghl,
         CAST(count_if(event_name = 'subscribe_chat_website_ghl') AS BIGINT) AS subscribe_chat_website_ghl,
         CAST(count_if(event_name = 'subscribe_chat_fbfunnel_ghl') AS BIGINT) AS subscribe_chat_fbfunnel_ghl,
         CAST(count_if(event_name = 'subscribe_chat_googlefunnel_ghl') AS BIGINT) AS subscribe_chat_googlefunnel_ghl,
         CAST(count_if(event_name = 'appt_cancelled_ghl') AS BIGINT) AS appt_cancelled_ghl,
         CAST(count_if(event_name = 'appt_noshow_ghl') AS BIGINT) AS appt_noshow_ghl,
         CAST(count_if(event_name = 'appt_show_ghl') AS BIGINT) AS appt_show_ghl
  FROM ev
  WHERE cg_id IS NULL OR NOT shared OR starts_with(campaign_name, cg_id) OR campaign_name IS NULL OR campaign_name = ''
  GROUP BY ALL
),
a AS (
  SELECT g.cg_id, g.report_date, g.campaign_id, g.campaign_name, g.ad_group_name, g.ad_name,
         g.micros, g.total_impressions, g.total_clicks, d.client_name, d.google_monthly_ad_budget
  FROM (
    SELECT p.cg_id, s.segments_date AS report_date, CAST(s.campaign_id AS VARCHAR) AS campaign_id, s.campaign_name,
           s.ad_group_name, s.ad_group_ad_ad_name AS ad_name,
           sum(s.metrics_cost_micros) AS micros, CAST(sum(s.metrics_impressions) AS BIGINT) AS total_impressions,
           CAST(sum(s.metrics_clicks) AS BIGINT) AS total_clicks
    FROM google_ad_stats s
    JOIN pairs p ON CAST(s.customer_id AS VARCHAR) = p.account_key
    JOIN owners o ON o.account_key = p.account_key
    WHERE NOT o.shared OR starts_with(s.campaign_name, p.cg_id) OR s.campaign_name IS NULL OR s.campaign_name = ''
    GROUP BY ALL
  ) g LEFT JOIN dim d ON d.cg_id = g.cg_id
),
j AS (
  SELECT a.*, e.* EXCLUDE (cg_id, client_name, google_monthly_ad_budget, report_date, campaign_id, campaign_name, ad_group_name),
         coalesce(a.cg_id, e.cg_id) AS cgid_, a.client_name AS a_client_name, e.client_name AS e_client_name,
         a.google_monthly_ad_budget AS a_budget, e.google_monthly_ad_budget AS e_budget,
         coalesce(a.report_date, e.report_date) AS report_date_,
         coalesce(e.campaign_id, a.campaign_id, '(no campaign)') AS campaign_id_,
         coalesce(e.campaign_name, a.campaign_name, '(no campaign)') AS campaign_name_,
         coalesce(e.ad_group_name, a.ad_group_name, '(no ad group)') AS ad_group_name_,
         coalesce(a.micros, 0) / 1e6 AS spend_
  FROM a FULL OUTER JOIN e
    ON a.cg_id = e.cg_id AND a.report_date = e.report_date
   AND coalesce(a.campaign_name, '(no campaign)') = coalesce(e.campaign_name, '(no campaign)')
   AND coalesce(a.ad_group_name, '(no ad group)') = coalesce(e.ad_group_name, '(no ad group)')
)
SELECT cgid_ AS cgid, coalesce(a_client_name, e_client_name, 'Unknown') AS client_name,
       coalesce(a_budget, e_budget, 0) AS google_monthly_ad_budget,
       CAST(date_trunc('month', report_date_) AS DATE) AS report_month, report_date_ AS report_date,
       campaign_id_ AS campaign_id, campaign_name_ AS campaign_name, ad_group_name_ AS ad_group_name,
       coalesce(ad_name, '(no ad)') AS ad_name, coalesce(source, '(no source)') AS source,
       coalesce(subscribe_survey_meta_ghl, 0) AS subscribe_survey_meta_ghl,
       coalesce(subscribe_form_meta_ghl, 0) AS subscribe_form_meta_ghl,
       coalesce(subscribe_form_google_ghl, 0) AS subscribe_form_google_ghl,
       coalesce(subscribe_survey_google_ghl, 0) AS subscribe_survey_google_ghl,
       coalesce(subscribe_call_meta_ghl, 0) AS subscribe_call_meta_ghl,
       coalesce(subscribe_call_google_ghl, 0) AS subscribe_call_google_ghl,
       coalesce(subscribe_call_citations_ghl, 0) AS subscribe_call_citations_ghl,
       coalesce(subscribe_call_website_ghl, 0) AS subscribe_call_website_ghl,
       coalesce(subscribe_call_press_ghl, 0) AS subscribe_call_press_ghl,
       coalesce(subscribe_call_gbp_ghl, 0) AS subscribe_call_gbp_ghl,
       coalesce(subscribe_call_main_ghl, 0) AS subscribe_call_main_ghl,
       coalesce(subscribe_call_seo_ghl, 0) AS subscribe_call_seo_ghl,
       coalesce(subscribe_fb_messenger_ghl, 0) AS subscribe_fb_messenger_ghl,
       coalesce(subscribe_ig_messenger_ghl, 0) AS subscribe_ig_messenger_ghl,
       coalesce(subscribe_appt_booked_ghl, 0) AS subscribe_appt_booked_ghl,
       coalesce(subscribe_form_website_ghl, 0) AS subscribe_form_website_ghl,
       coalesce(subscribe_chat_website_ghl, 0) AS subscribe_chat_website_ghl,
       coalesce(subscribe_chat_fbfunnel_ghl, 0) AS subscribe_chat_fbfunnel_ghl,
       coalesce(subscribe_chat_googlefunnel_ghl, 0) AS subscribe_chat_googlefunnel_ghl,
       coalesce(appt_cancelled_ghl, 0) AS appt_cancelled_ghl,
       coalesce(appt_noshow_ghl, 0) AS appt_noshow_ghl,
       coalesce(appt_show_ghl, 0) AS appt_show_ghl,
       spend_ AS total_spend, coalesce(total_impressions, 0) AS total_impressions,
       coalesce(total_clicks, 0) AS total_clicks,
       coalesce(CASE WHEN total_clicks IS NULL OR total_clicks = 0 THEN NULL ELSE spend_ / total_clicks END, 0.0) AS avg_cpc,
       coalesce(CASE WHEN total_impressions IS NULL OR total_impressions = 0 THEN NULL ELSE spend_ / total_impressions * 1000 END, 0.0) AS avg_cpm,
       coalesce(CASE WHEN total_impressions IS NULL OR total_impressions = 0 THEN NULL
                     ELSE total_clicks / total_impressions END, 0.0) AS ctr
FROM j
