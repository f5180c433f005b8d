-- meta_spend_leads: CRM lead counts beside Meta spend per client, day, campaign, ad set and ad.
WITH ev AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS report_date,
         collected_traffic_source.manual_campaign_name AS campaign_name,
         collected_traffic_source.manual_medium AS adset_name,
         collected_traffic_source.manual_content AS ad_name,
         event_name
  FROM web_events
),
counts AS (
  SELECT property_id, report_date, campaign_name, adset_name, ad_name,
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
  FROM ev WHERE report_date IS NOT NULL
  GROUP BY ALL
),
dim AS (
  SELECT cg_id AS cgid, ga4_property_id AS property_id, client_name,
         count(*) OVER (PARTITION BY ga4_property_id) AS sharers
  FROM current_clients WHERE ga4_property_id IS NOT NULL
),
m AS (
  SELECT d.cgid, d.client_name, c.report_date, c.campaign_name, c.adset_name, c.ad_name,
         c.subscribe_survey_meta_ghl * coalesce(d.sharers, 1) AS subscribe_survey_meta_ghl,
         c.subscribe_form_meta_ghl * coalesce(d.sharers, 1) AS subscribe_form_meta_ghl,
         c.subscribe_form_google_ghl * coalesce(d.sharers, 1) AS subscribe_form_google_ghl,
         c.subscribe_survey_google_ghl * coalesce(d.sharers, 1) AS subscribe_survey_google_ghl,
         c.subscribe_call_meta_ghl * coalesce(d.sharers, 1) AS subscribe_call_meta_ghl,
         c.subscribe_call_google_ghl * coalesce(d.sharers, 1) AS subscribe_call_google_ghl,
         c.subscribe_call_citations_ghl * coalesce(d.sharers, 1) AS subscribe_call_citations_ghl,
         c.subscribe_call_website_ghl * coalesce(d.sharers, 1) AS subscribe_call_website_ghl,
         c.subscribe_call_press_ghl * coalesce(d.sharers, 1) AS subscribe_call_press_ghl,
         c.subscribe_call_gbp_ghl * coalesce(d.sharers, 1) AS subscribe_call_gbp_ghl,
         c.subscribe_call_main_ghl * coalesce(d.sharers, 1) AS subscribe_call_main_ghl,
         c.subscribe_call_seo_ghl * coalesce(d.sharers, 1) AS subscribe_call_seo_ghl,
         c.subscribe_fb_messenger_ghl * coalesce(d.sharers, 1) AS subscribe_fb_messenger_ghl,
         c.subscribe_ig_messenger_ghl * coalesce(d.sharers, 1) AS subscribe_ig_messenger_ghl,
         c.subscribe_appt_booked_ghl * coalesce(d.sharers, 1) AS subscribe_appt_booked_ghl,
         c.subscribe_form_website_ghl * coalesce(d.sharers, 1) AS subscribe_form_website_ghl,
         c.subscribe_chat_website_ghl * coalesce(d.sharers, 1) AS subscribe_chat_website_ghl,
         c.subscribe_chat_fbfunnel_ghl * coalesce(d.sharers, 1) AS subscribe_chat_fbfunnel_ghl,
         c.subscribe_chat_googlefunnel_ghl * coalesce(d.sharers, 1) AS subscribe_chat_googlefunnel_ghl,
         c.appt_cancelled_ghl * coalesce(d.sharers, 1) AS appt_cancelled_ghl,
         c.appt_noshow_ghl * coalesce(d.sharers, 1) AS appt_noshow_ghl,
         c.appt_show_ghl * coalesce(d.sharers, 1) AS appt_show_ghl
  FROM counts c LEFT JOIN dim d ON c.property_id = d.property_id
),
a AS (
  SELECT cgid, client_name, date_spend AS report_date, campaign_name, adset_name, ad_name,
         sum(CAST(total_spend AS DECIMAL(20, 2))) AS total_spend,
         CAST(sum(total_impressions) AS BIGINT) AS total_impressions,
         CAST(sum(total_clicks) AS BIGINT) AS total_clicks,
         avg(avg_cpc) AS avg_cpc, avg(avg_cpm) AS avg_cpm, avg(avg_ctr) AS avg_ctr,
         CAST(sum(total_reach) AS BIGINT) AS total_reach,
         CAST(sum(total_unique_clicks) AS BIGINT) AS total_unique_clicks
  FROM meta_ads_daily
  GROUP BY ALL
),
j AS (
  SELECT coalesce(m.cgid, a.cgid) AS cgid,
         coalesce(m.client_name, a.client_name, 'Unknown') AS client_name,
         coalesce(m.report_date, a.report_date) AS report_date,
         coalesce(m.campaign_name, a.campaign_name, '(no campaign)') AS campaign_name,
         coalesce(m.adset_name, a.adset_name, '(no adset)') AS adset_name,
         coalesce(m.ad_name, a.ad_name, '(no ad)') AS ad_name,
         coalesce(m.subscribe_survey_meta_ghl, 0) AS subscribe_survey_meta_ghl,
       coalesce(m.subscribe_form_meta_ghl, 0) AS subscribe_form_meta_ghl,
       coalesce(m.subscribe_form_google_ghl, 0) AS subscribe_form_google_ghl,
       coalesce(m.subscribe_survey_google_ghl, 0) AS subscribe_survey_google_ghl,
       coalesce(m.subscribe_call_meta_ghl, 0) AS subscribe_call_meta_ghl,
       coalesce(m.subscribe_call_google_ghl, 0) AS subscribe_call_google_ghl,
       coalesce(m.subscribe_call_citations_ghl, 0) AS subscribe_call_citations_ghl,
       coalesce(m.subscribe_call_website_ghl, 0) AS subscribe_call_website_ghl,
       coalesce(m.subscribe_call_press_ghl, 0) AS subscribe_call_press_ghl,
       coalesce(m.subscribe_call_gbp_ghl, 0) AS subscribe_call_gbp_ghl,
       coalesce(m.subscribe_call_main_ghl, 0) AS subscribe_call_main_ghl,
       coalesce(m.subscribe_call_seo_ghl, 0) AS subscribe_call_seo_ghl,
       coalesce(m.subscribe_fb_messenger_ghl, 0) AS subscribe_fb_messenger_ghl,
       coalesce(m.subscribe_ig_messenger_ghl, 0) AS subscribe_ig_messenger_ghl,
       coalesce(m.subscribe_appt_booked_ghl, 0) AS subscribe_appt_booked_ghl,
       coalesce(m.subscribe_form_website_ghl, 0) AS subscribe_form_website_ghl,
       coalesce(m.subscribe_chat_website_ghl, 0) AS subscribe_chat_website_ghl,
       coalesce(m.subscribe_chat_fbfunnel_ghl, 0) AS subscribe_chat_fbfunnel_ghl,
       coalesce(m.subscribe_chat_googlefunnel_ghl, 0) AS subscribe_chat_googlefunnel_ghl,
       coalesce(m.appt_cancelled_ghl, 0) AS appt_cancelled_ghl,
       coalesce(m.appt_noshow_ghl, 0) AS appt_noshow_ghl,
       coalesce(m.appt_show_ghl, 0) AS appt_show_ghl,
         coalesce(CAST(a.total_spend AS DOUBLE), 0) AS total_spend,
         coalesce(a.total_impressions, 0) AS total_impressions,
         coalesce(a.total_clicks, 0) AS total_clicks,
         coalesce(a.avg_cpc, 0) AS avg_cpc, coalesce(a.avg_cpm, 0) AS avg_cpm, coalesce(a.avg_ctr, 0) AS avg_ctr,
         coalesce(a.total_reach, 0) AS total_reach,
         coalesce(a.total_unique_clicks, 0) AS total_unique_clicks
  FROM m FULL OUTER JOIN a
    ON m.cgid = a.cgid AND m.report_date = a.report_date
   AND coalesce(m.campaign_name, '(no campaign)') = coalesce(a.campaign_name, '(no campaign)')
   AND coalesce(m.adset_name, '(no adset)') = coalesce(a.adset_name, '(no adset)')
   AND coalesce(m.ad_name, '(no ad)') = coalesce(a.ad_name, '(no ad)')
)
SELECT j.cgid, j.client_name, s.ars, s.client_status,
       CAST(date_trunc('month', j.report_date) AS DATE) AS report_month, j.report_date,
       j.campaign_name, j.adset_name, j.ad_name,
       j.subscribe_survey_meta_ghl, j.subscribe_form_meta_ghl, j.subscribe_form_google_ghl, j.subscribe_survey_google_ghl, j.subscribe_call_meta_ghl, j.subscribe_call_google_ghl, j.subscribe_call_citations_ghl, j.subscribe_call_website_ghl, j.subscribe_call_press_ghl, j.subscribe_call_gbp_ghl, j.subscribe_call_main_ghl, j.subscribe_call_seo_ghl, j.subscribe_fb_messenger_ghl, j.subscribe_ig_messenger_ghl, j.subscribe_appt_booked_ghl, j.subscribe_form_website_ghl, j.subscribe_chat_website_ghl, j.subscribe_chat_fbfunnel_ghl, j.subscribe_chat_googlefunnel_ghl, j.appt_cancelled_ghl, j.appt_noshow_ghl, j.appt_show_ghl,
       j.total_spend, j.total_impressions, j.total_clicks, j.avg_cpc, j.avg_cpm, j.avg_ctr,
       j.total_reach, j.total_unique_clicks
FROM j LEFT JOIN current_clients s ON j.cgid = s.cg_id
