-- One analytics payload per webhook delivery; parameters that are NULL are left out of the body.
WITH keyed AS (
  SELECT *,
         CASE WHEN ga_client_id IS NULL OR ga_client_id = '' THEN '999999999.1609459200'
              WHEN starts_with(ga_client_id, 'GA1.1.') THEN substr(ga_client_id, 7)
              ELSE ga_client_id END AS client_id
  FROM crm_webhooks
)
SELECT measurement_id, event_name, client_id,
       CAST(json_object(
         'client_id', client_id,
         'events', json_array(json_object(
           'name', event_name,
           'params', json_merge_patch('{}', json_object(
             'source', utm_source, 'medium', utm_medium, 'campaign', utm_campaign, 'term', utm_term,
             'content', utm_content, 'campaign_id', campaign_id, 'appointment_id', appointment_id,
             'page_location', page_location, 'page_referrer', page_referrer, 'fbclid', fbclid,
             'session_source', session_source, 'ad_id', ad_id, 'ad_group_id', ad_group_id,
             'engagement_time_msec', '100'))))) AS VARCHAR) AS body,
       received_at
FROM keyed
