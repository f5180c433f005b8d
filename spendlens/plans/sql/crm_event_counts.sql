-- Daily webhook deliveries per stream and event, with and without exact repeats.
WITH d AS (
  SELECT measurement_id, CAST(timezone('UTC', received_at) AS DATE) AS received_date, event_name,
         CAST(count(*) AS BIGINT) AS deliveries,
         CAST(count_if(ga_client_id IS NOT NULL AND ga_client_id <> '') AS BIGINT) AS with_client_id
  FROM crm_webhooks GROUP BY ALL
),
u AS (
  SELECT measurement_id, CAST(timezone('UTC', received_at) AS DATE) AS received_date, event_name,
         CAST(count(*) AS BIGINT) AS distinct_deliveries
  FROM (SELECT DISTINCT * FROM crm_webhooks) GROUP BY ALL
)
SELECT d.measurement_id, d.received_date, d.event_name, d.deliveries, u.distinct_deliveries, d.with_client_id
FROM d JOIN u ON d.measurement_id = u.measurement_id AND d.received_date = u.received_date
 AND d.event_name = u.event_name
