-- Per client and event day: tracked event counts beside raw ad totals and mean source rates.
WITH props AS (
  SELECT cg_id, max(ga4_property_id) AS property_id FROM client_mapping WHERE cg_id IS NOT NULL
  GROUP BY cg_id HAVING max(ga4_property_id) IS NOT NULL
),
ev AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS report_date,
         CAST(count_if(event_name = 'subscribe_survey_meta_gtm') AS BIGINT) AS subscribe_survey_meta_gtm,
         CAST(count_if(event_name = 'subscribe_form_meta_gtm') AS BIGINT) AS subscribe_form_meta_gtm,
         CAST(count_if(event_name = 'subscribe_form_google_gtm') AS BIGINT) AS subscribe_form_google_gtm,
         CAST(count_if(event_name = 'subscribe_survey_google_gtm') AS BIGINT) AS subscribe_survey_google_gtm,
         CAST(count_if(event_name = 'subscribe_call_meta_gtm') AS BIGINT) AS subscribe_call_meta_gtm,
         CAST(count_if(event_name = 'subscribe_call_google_gtm') AS BIGINT) AS subscribe_call_google_gtm,
         CAST(count_if(event_name = 'subscribe_call_citations_gtm') AS BIGINT) AS subscribe_call_citations_gtm,
         CAST(count_if(event_name = 'subscribe_call_website_gtm') AS BIGINT) AS subscribe_call_website_gtm,
         CAST(count_if(event_name = 'subscribe_call_press_gtm') AS BIGINT) AS subscribe_call_press_gtm,
         CAST(count_if(event_name = 'subscribe_call_gbp_gtm') AS BIGINT) AS subscribe_call_gbp_gtm,
         CAST(count_if(event_name = 'subscribe_call_main_gtm') AS BIGINT) AS subscribe_call_main_gtm,
         CAST(count_if(event_name = 'subscribe_call_seo_gtm') AS BIGINT) AS subscribe_call_seo_gtm,
         CAST(count_if(event_name = 'subscribe_fb_messenger_gtm') AS BIGINT) AS subscribe_fb_messenger_gtm,
         CAST(count_if(event_name = 'subscribe_ig_messenger_gtm') AS BIGINT) AS subscribe_ig_messenger_gtm,
         CAST(count_if(event_name = 'subscribe_form_website_gtm') AS BIGINT) AS subscribe_form_website_gtm,
         CAST(count_if(event_name = 'subscribe_chat_website_gtm') AS BIGINT) AS subscribe_chat_website_gtm,
         CAST(count_if(event_name = 'subscribe_chat_fbfunnel_gtm') AS BIGINT) AS subscribe_chat_fbfunnel_gtm,
         CAST(count_if(event_name = 'subscribe_chat_googlefunnel_gtm') AS BIGINT) AS subscribe_chat_googlefunnel_gtm,
         CAST(count_if(event_name = 'subscribe_call_youtube_gtm') AS BIGINT) AS subscribe_call_youtube_gtm,
         CAST(count_if(event_name = 'subscribe_appt_request_gtm') AS BIGINT) AS subscribe_appt_request_gtm,
         CAST(count_if(event_name = 'pageview_funnel_gtm') AS BIGINT) AS pageview_funnel_gtm,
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
         CAST(count_if(event_name = 'appt_show_ghl') AS BIGINT) AS appt_show_ghl,
         CAST(count(*) AS BIGINT) AS total_events
  FROM web_events WHERE try_strptime(event_date, '%Y%m%d') IS NOT NULL
  GROUP BY ALL
),
c AS (SELECT p.cg_id, e.* FROM ev e JOIN props p ON e.property_id = p.property_id),
ads AS (
  SELECT nullif(regexp_extract(campaign_name, '^CG[0-9]+'), '') AS cg_id, date_start AS report_date,
         CAST(sum(CAST(spend AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend,
         CAST(sum(impressions) AS BIGINT) AS total_impressions, CAST(sum(clicks) AS BIGINT) AS total_clicks,
         CAST(sum(reach) AS BIGINT) AS total_reach, CAST(sum(unique_clicks) AS BIGINT) AS total_unique_clicks,
         avg(coalesce(cpc, 0)) AS avg_cpc, avg(coalesce(cpm, 0)) AS avg_cpm, avg(coalesce(ctr, 0)) AS avg_ctr
  FROM ad_insights WHERE regexp_extract(campaign_name, '^CG[0-9]+') <> ''
  GROUP BY ALL
)
SELECT c.cg_id, c.property_id, CAST(date_trunc('month', c.report_date) AS DATE) AS report_month, c.report_date,
       c.subscribe_survey_meta_gtm, c.subscribe_form_meta_gtm, c.subscribe_form_google_gtm, c.subscribe_survey_google_gtm, c.subscribe_call_meta_gtm, c.subscribe_call_google_gtm, c.subscribe_call_citations_gtm, c.subscribe_call_website_gtm, c.subscribe_call_press_gtm, c.subscribe_call_gbp_gtm, c.subscribe_call_main_gtm, c.subscribe_call_seo_gtm, c.subscribe_fb_messenger_gtm, c.subscribe_ig_messenger_gtm, c.subscribe_form_website_gtm, c.subscribe_chat_website_gtm, c.subscribe_chat_fbfunnel_gtm, c.subscribe_chat_googlefunnel_gtm, c.subscribe_call_youtube_gtm, c.subscribe_appt_request_gtm, c.pageview_funnel_gtm, c.subscribe_survey_meta_ghl, c.subscribe_form_meta_ghl, c.subscribe_form_google_ghl, c.subscribe_survey_google_ghl, c.subscribe_call_meta_ghl, c.subscribe_call_google_ghl, c.subscribe_call_citations_ghl, c.subscribe_call_website_ghl, c.subscribe_call_press_ghl, c.subscribe_call_gbp_ghl, c.subscribe_call_main_ghl, c.subscribe_call_seo_ghl, c.subscribe_fb_messenger_ghl, c.subscribe_ig_messenger_ghl, c.subscribe_appt_booked_ghl, c.subscribe_form_website_ghl, c.subscribe_chat_website_ghl, c.subscribe_chat_fbfunnel_ghl, c.subscribe_chat_googlefunnel_ghl, c.appt_cancelled_ghl, c.appt_noshow_ghl, c.appt_show_ghl, c.total_events,
       coalesce(a.total_spend, 0) AS total_spend, coalesce(a.total_impressions, 0) AS total_impressions,
       coalesce(a.total_clicks, 0) AS total_clicks, coalesce(a.total_reach, 0) AS total_reach,
       coalesce(a.total_unique_clicks, 0) AS total_unique_clicks, coalesce(a.avg_cpc, 0) AS avg_cpc,
       coalesce(a.avg_cpm, 0) AS avg_cpm, coalesce(a.avg_ctr, 0) AS avg_ctr,
       CAST(count(*) OVER (PARTITION BY c.cg_id) AS BIGINT) AS debug_row_count
FROM c LEFT JOIN ads a ON c.cg_id = a.cg_id AND c.report_date = a.report_date
