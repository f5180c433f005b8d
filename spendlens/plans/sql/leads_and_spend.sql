-- Survey and form leads beside campaign spend; every mapping row of a property joins.
WITH leads AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS property_id,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS event_date,
         collected_traffic_source.manual_campaign_name AS campaign_name,
         collected_traffic_source.manual_content AS ad_name,
         collected_traffic_source.manual_medium AS adset_name,
         CAST(count(*) AS BIGINT) AS lead_count
  FROM web_events
  WHERE event_name IN ('subscribe_survey_meta_ghl', 'subscribe_form_meta_ghl', 'subscribe_form_google_ghl', 'subscribe_survey_google_ghl')
  GROUP BY ALL
),
dim AS (
  SELECT ga4_property_id, cg_id, client_name FROM client_mapping WHERE ga4_property_id IS NOT NULL
),
j AS (
  SELECT d.client_name, d.cg_id AS cgid, l.* FROM leads l LEFT JOIN dim d ON l.property_id = d.ga4_property_id
),
s AS (
  SELECT cgid, date_spend, lower(regexp_replace(coalesce(campaign_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS campaign_key, total_spend FROM campaign_spend
)
SELECT j.client_name, j.cgid, j.event_date, j.campaign_name, j.ad_name, j.adset_name, j.lead_count,
       CAST(coalesce(sum(CAST(s.total_spend AS DECIMAL(20, 2))), 0) AS DOUBLE) AS total_spend
FROM j LEFT JOIN s ON j.cgid = s.cgid AND j.event_date = s.date_spend AND lower(regexp_replace(coalesce(j.campaign_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) = s.campaign_key
GROUP BY j.client_name, j.cgid, j.event_date, j.campaign_name, j.ad_name, j.adset_name, j.lead_count
