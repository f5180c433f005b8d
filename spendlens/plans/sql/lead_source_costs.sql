-- Campaign spend in micros, divided among the sources of the day's leads by largest remainder.
WITH once AS (  -- several board names of one key repeat its spend rows
  SELECT DISTINCT * EXCLUDE (client_name) FROM meta_ads_daily_latest
),
spend AS (
  SELECT channel, cgid, day, campaign, CAST(sum(micros) AS HUGEINT) AS micros FROM (
    SELECT 'meta' AS channel, cgid, date_spend AS day, lower(regexp_replace(coalesce(campaign_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS campaign, CAST(round(total_spend * 1e6) AS BIGINT) AS micros FROM once
    UNION ALL
    SELECT 'google', cg_id, segments_date, lower(regexp_replace(coalesce(campaign_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), CAST(round(cost * 1e6) AS BIGINT) FROM google_spend_by_ad_group WHERE cg_id IS NOT NULL
  ) GROUP BY ALL
),
leads AS (
  SELECT CASE WHEN event_name LIKE '%meta_ghl' THEN 'meta' ELSE 'google' END AS channel, c.cg_id AS cgid,
         CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, lower(regexp_replace(coalesce(collected_traffic_source.manual_campaign_name, ''), '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS campaign,
         coalesce(collected_traffic_source.manual_source, '(no source)') AS source, count(*) AS leads
  FROM web_events e JOIN current_clients c ON c.ga4_property_id = nullif(regexp_extract(e.dataset_name, 'analytics_(.*)$', 1), '')
  WHERE event_name IN ('subscribe_survey_meta_ghl', 'subscribe_form_meta_ghl', 'subscribe_survey_google_ghl', 'subscribe_form_google_ghl')
    AND try_strptime(event_date, '%Y%m%d') IS NOT NULL
  GROUP BY ALL
),
shares AS (
  SELECT l.*, coalesce(micros, 0) AS micros, sum(l.leads) OVER c AS total
  FROM leads l LEFT JOIN spend s USING (channel, cgid, day, campaign)
  WINDOW c AS (PARTITION BY l.channel, l.cgid, l.day, l.campaign)
),
ranked AS (
  SELECT *, micros * leads // total AS share,
         row_number() OVER (PARTITION BY channel, cgid, day, campaign ORDER BY micros * leads % total DESC, source) AS place
  FROM shares
)
SELECT channel, cgid, day AS report_date, campaign AS campaign_name, source, leads,
       CAST(share + CASE WHEN place <= micros - sum(share) OVER (PARTITION BY channel, cgid, day, campaign) THEN 1 ELSE 0 END AS BIGINT) AS cost_micros
FROM ranked
UNION ALL
SELECT channel, cgid, day, campaign, NULL, 0, CAST(micros AS BIGINT) FROM spend ANTI JOIN leads USING (channel, cgid, day, campaign)
