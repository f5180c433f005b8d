-- Per input table: rows, first and last data day, days in that span without rows, and the last arrival.
WITH days AS (
  SELECT 'ad_insights' AS source, date_start AS d, extracted_at AS a FROM ad_insights
  UNION ALL SELECT 'google_ad_stats', segments_date, CAST(NULL AS TIMESTAMPTZ) FROM google_ad_stats
  UNION ALL SELECT 'web_events', CAST(try_strptime(event_date, '%Y%m%d') AS DATE), landed_at FROM web_events
  UNION ALL SELECT 'event_reports', startDate, CAST(NULL AS TIMESTAMPTZ) FROM event_reports
  UNION ALL SELECT 'board_snapshots', CAST(extracted_at AS DATE), extracted_at FROM board_snapshots
  UNION ALL SELECT 'listing_responses', CAST(fetched_at AS DATE), fetched_at FROM listing_responses
  UNION ALL SELECT 'location_daily', date, load_timestamp FROM location_daily
  UNION ALL SELECT 'crm_webhooks', CAST(received_at AS DATE), received_at FROM crm_webhooks
)
SELECT source, CAST(count(*) AS BIGINT) AS rows, min(d) AS first_day, max(d) AS last_day,
       CAST(count(DISTINCT d) AS BIGINT) AS days_with_data,
       CAST(coalesce(datediff('day', min(d), max(d)) + 1 - count(DISTINCT d), 0) AS BIGINT) AS missing_days,
       max(a) AS last_arrival
FROM days GROUP BY source
