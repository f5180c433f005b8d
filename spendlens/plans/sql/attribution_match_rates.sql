-- Per client key: attribution keys matched between events and spend, and what one-sided keys carry.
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
ek AS (
  SELECT cgid, report_date, coalesce(campaign_name, '(no campaign)') AS c, coalesce(adset_name, '(no adset)') AS s,
         coalesce(ad_name, '(no ad)') AS a, sum(subscribe_survey_meta_ghl + subscribe_form_meta_ghl + subscribe_form_google_ghl + subscribe_survey_google_ghl + subscribe_call_meta_ghl + subscribe_call_google_ghl + subscribe_call_citations_ghl + subscribe_call_website_ghl + subscribe_call_press_ghl + subscribe_call_gbp_ghl + subscribe_call_main_ghl + subscribe_call_seo_ghl + subscribe_fb_messenger_ghl + subscribe_ig_messenger_ghl + subscribe_appt_booked_ghl + subscribe_form_website_ghl + subscribe_chat_website_ghl + subscribe_chat_fbfunnel_ghl + subscribe_chat_googlefunnel_ghl + appt_cancelled_ghl + appt_noshow_ghl + appt_show_ghl) AS leads
  FROM m WHERE cgid IS NOT NULL GROUP BY ALL
),
sk AS (
  SELECT cgid, report_date, coalesce(campaign_name, '(no campaign)') AS c, coalesce(adset_name, '(no adset)') AS s,
         coalesce(ad_name, '(no ad)') AS a, sum(total_spend) AS spend
  FROM a WHERE cgid IS NOT NULL GROUP BY ALL
),
k AS (
  SELECT coalesce(ek.cgid, sk.cgid) AS cgid, ek.cgid IS NOT NULL AS is_ev, sk.cgid IS NOT NULL AS is_sp, ek.leads, sk.spend
  FROM ek FULL OUTER JOIN sk
    ON ek.cgid = sk.cgid AND ek.report_date = sk.report_date AND ek.c = sk.c AND ek.s = sk.s AND ek.a = sk.a
)
SELECT cgid,
       CAST(count_if(is_ev AND is_sp) AS BIGINT) AS matched_keys,
       CAST(count_if(is_ev AND NOT is_sp) AS BIGINT) AS event_only_keys,
       CAST(count_if(is_sp AND NOT is_ev) AS BIGINT) AS spend_only_keys,
       CAST(coalesce(sum(leads) FILTER (WHERE is_ev AND NOT is_sp), 0) AS BIGINT) AS event_only_leads,
       CAST(coalesce(sum(spend) FILTER (WHERE is_sp AND NOT is_ev), 0) AS DOUBLE) AS spend_only_spend
FROM k GROUP BY cgid
