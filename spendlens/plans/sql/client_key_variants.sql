-- The four client-key readings of every distinct campaign name per ad channel.
WITH names AS (
  SELECT DISTINCT 'meta' AS source, campaign_name FROM ad_insights WHERE campaign_name IS NOT NULL
  UNION
  SELECT DISTINCT 'google', campaign_name FROM google_ad_stats WHERE campaign_name IS NOT NULL
),
k AS (
  SELECT source, campaign_name,
         nullif(regexp_extract(campaign_name, '^CG[0-9]+'), '') AS key_raw,
         nullif(regexp_extract(upper(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '^CG[0-9]+'), '') AS key_clean,
         nullif(regexp_extract(regexp_replace(campaign_name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^([^-\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*)', 1), '') AS key_token
  FROM names
)
SELECT source, campaign_name, key_raw, key_clean,
       'CG' || CAST(TRY_CAST(substr(key_clean, 3) AS BIGINT) AS VARCHAR) AS key_numeric,
       key_token, key_raw IS NOT DISTINCT FROM key_clean AS agree
FROM k
