-- Monthly listing metric totals per location with the least client key of 2025-03.
WITH owner AS (
  SELECT gmb_location_id AS location_id, min(cg_id) AS cg_id FROM client_mapping
  WHERE report_month = '2025-03' AND gmb_location_id IS NOT NULL AND cg_id IS NOT NULL GROUP BY 1
),
g AS (
  SELECT location_id, CAST(date_trunc('month', date) AS DATE) AS month,
       CAST(sum(BUSINESS_IMPRESSIONS_DESKTOP_MAPS) AS BIGINT) AS BUSINESS_IMPRESSIONS_DESKTOP_MAPS,
       CAST(sum(BUSINESS_IMPRESSIONS_DESKTOP_SEARCH) AS BIGINT) AS BUSINESS_IMPRESSIONS_DESKTOP_SEARCH,
       CAST(sum(BUSINESS_IMPRESSIONS_MOBILE_MAPS) AS BIGINT) AS BUSINESS_IMPRESSIONS_MOBILE_MAPS,
       CAST(sum(BUSINESS_IMPRESSIONS_MOBILE_SEARCH) AS BIGINT) AS BUSINESS_IMPRESSIONS_MOBILE_SEARCH,
       CAST(sum(BUSINESS_CONVERSATIONS) AS BIGINT) AS BUSINESS_CONVERSATIONS,
       CAST(sum(BUSINESS_DIRECTION_REQUESTS) AS BIGINT) AS BUSINESS_DIRECTION_REQUESTS,
       CAST(sum(CALL_CLICKS) AS BIGINT) AS CALL_CLICKS,
       CAST(sum(WEBSITE_CLICKS) AS BIGINT) AS WEBSITE_CLICKS,
       CAST(sum(BUSINESS_BOOKINGS) AS BIGINT) AS BUSINESS_BOOKINGS,
       CAST(sum(BUSINESS_FOOD_ORDERS) AS BIGINT) AS BUSINESS_FOOD_ORDERS,
       CAST(sum(BUSINESS_FOOD_MENU_CLICKS) AS BIGINT) AS BUSINESS_FOOD_MENU_CLICKS,
       CAST(count(*) AS BIGINT) AS days
  FROM location_daily GROUP BY 1, 2
)
SELECT g.location_id, g.month, o.cg_id, BUSINESS_IMPRESSIONS_DESKTOP_MAPS, BUSINESS_IMPRESSIONS_DESKTOP_SEARCH, BUSINESS_IMPRESSIONS_MOBILE_MAPS, BUSINESS_IMPRESSIONS_MOBILE_SEARCH, BUSINESS_CONVERSATIONS, BUSINESS_DIRECTION_REQUESTS, CALL_CLICKS, WEBSITE_CLICKS, BUSINESS_BOOKINGS, BUSINESS_FOOD_ORDERS, BUSINESS_FOOD_MENU_CLICKS, g.days
FROM g LEFT JOIN owner o ON g.location_id = o.location_id
