-- Source values that no client mapping row claims.
WITH props AS (
  SELECT nullif(regexp_extract(dataset_name, 'analytics_(.*)$', 1), '') AS source_id FROM web_events
),
keys AS (
  SELECT nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), '') AS source_id
  FROM ad_insights
)
SELECT 'property' AS kind, source_id, CAST(count(*) AS BIGINT) AS source_rows FROM props
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT ga4_property_id FROM client_mapping WHERE ga4_property_id IS NOT NULL)
GROUP BY source_id
UNION ALL
SELECT 'meta_key', source_id, CAST(count(*) AS BIGINT) FROM keys
WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT cg_id FROM client_mapping WHERE cg_id IS NOT NULL)
GROUP BY source_id
UNION ALL
SELECT 'location', location_id, CAST(count(*) AS BIGINT) FROM location_daily
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT gmb_location_id FROM client_mapping WHERE gmb_location_id IS NOT NULL)
GROUP BY location_id
