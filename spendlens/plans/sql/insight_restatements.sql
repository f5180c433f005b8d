-- Ad-days whose measures changed between extractions.
WITH g AS (
  SELECT account_id, ad_id, date_start,
         CAST(count(DISTINCT (spend, impressions, clicks, reach, unique_clicks)) AS BIGINT) AS versions,
         CAST(count(*) AS BIGINT) AS extractions,
         arg_min_null(spend, (extracted_at, spend IS NULL, spend)) AS first_spend,
         arg_max_null(spend, (extracted_at, coalesce(spend, -1e308))) AS last_spend,
         max(extracted_at) AS last_extracted_at
  FROM ad_insights GROUP BY ALL
)
SELECT * FROM g WHERE versions > 1
