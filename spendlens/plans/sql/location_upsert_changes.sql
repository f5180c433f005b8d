-- Per update day: keys inserted, rows corrected and rows rewritten unchanged.
WITH b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, date) AS rn FROM location_daily) WHERE rn = 1
),
j AS (
  SELECT u.date, b.location_id IS NOT NULL AS present, u.store_id IS NOT DISTINCT FROM b.store_id AND u.account_id IS NOT DISTINCT FROM b.account_id AND u.location_title IS NOT DISTINCT FROM b.location_title AND u.store_code IS NOT DISTINCT FROM b.store_code AND u.is_verified IS NOT DISTINCT FROM b.is_verified AND u.BUSINESS_IMPRESSIONS_DESKTOP_MAPS IS NOT DISTINCT FROM b.BUSINESS_IMPRESSIONS_DESKTOP_MAPS AND u.BUSINESS_IMPRESSIONS_DESKTOP_SEARCH IS NOT DISTINCT FROM b.BUSINESS_IMPRESSIONS_DESKTOP_SEARCH AND u.BUSINESS_IMPRESSIONS_MOBILE_MAPS IS NOT DISTINCT FROM b.BUSINESS_IMPRESSIONS_MOBILE_MAPS AND u.BUSINESS_IMPRESSIONS_MOBILE_SEARCH IS NOT DISTINCT FROM b.BUSINESS_IMPRESSIONS_MOBILE_SEARCH AND u.BUSINESS_CONVERSATIONS IS NOT DISTINCT FROM b.BUSINESS_CONVERSATIONS AND u.BUSINESS_DIRECTION_REQUESTS IS NOT DISTINCT FROM b.BUSINESS_DIRECTION_REQUESTS AND u.CALL_CLICKS IS NOT DISTINCT FROM b.CALL_CLICKS AND u.WEBSITE_CLICKS IS NOT DISTINCT FROM b.WEBSITE_CLICKS AND u.BUSINESS_BOOKINGS IS NOT DISTINCT FROM b.BUSINESS_BOOKINGS AND u.BUSINESS_FOOD_ORDERS IS NOT DISTINCT FROM b.BUSINESS_FOOD_ORDERS AND u.BUSINESS_FOOD_MENU_CLICKS IS NOT DISTINCT FROM b.BUSINESS_FOOD_MENU_CLICKS AS same
  FROM location_metrics u LEFT JOIN b ON u.location_id = b.location_id AND u.date = b.date
)
SELECT date, CAST(count_if(NOT present) AS BIGINT) AS inserted,
       CAST(count_if(present AND NOT same) AS BIGINT) AS updated,
       CAST(count_if(present AND same) AS BIGINT) AS unchanged
FROM j GROUP BY date
