-- One row per listing location with title, store code and verification.
SELECT regexp_extract(account_id, '[^/]*$') AS account_id,
       regexp_extract(l.name, '[^/]*$') AS location_id,
       CASE WHEN l.title IS NULL OR l.title = '' THEN 'Unknown' ELSE l.title END AS location_title,
       l.storeCode AS store_code,
       coalesce(l.metadata.hasVoiceOfMerchant, false) AS is_verified
FROM (SELECT account_id, unnest(locations) AS l FROM listing_locations)
