-- Daily load run 2025-03-01 04:00 UTC: rows for 2025-02-21 .. 2025-02-27 from responses fetched by then.
WITH resp AS (
  SELECT location_id, fetched_at, md5(CAST(multiDailyMetricTimeSeries AS VARCHAR)) AS resp_id,
         flatten(list_transform(coalesce(multiDailyMetricTimeSeries, []), lambda o:
           flatten(list_transform(coalesce(o.dailyMetricTimeSeries, []), lambda s:
             list_transform(coalesce(s.timeSeries.datedValues, []), lambda v:
               {'metric': s.dailyMetric, 'y': v.date.year, 'm': v.date.month, 'd': v.date.day, 'value': v.value}))))) AS pts
  FROM listing_responses
  WHERE fetched_at <= TIMESTAMPTZ '2025-03-01 04:00:00+00'
),
p AS (
  SELECT location_id, fetched_at, resp_id, unnest(range(1, len(pts) + 1)) AS pos, unnest(pts) AS pt FROM resp
),
pd AS (
  SELECT location_id, fetched_at, resp_id, pos, pt.metric AS metric, pt.value AS value,
         TRY_CAST(printf('%04d-%02d-%02d', pt.y, pt.m, pt.d) AS DATE) AS date
  FROM p
),
bad AS (
  SELECT DISTINCT location_id, fetched_at, resp_id FROM pd
  WHERE date IS NOT NULL AND value IS NOT NULL AND NOT regexp_matches(value, '^\s*[+-]?[0-9]+\s*$')
),
ok AS (
  SELECT pd.*, coalesce(TRY_CAST(trim(value) AS BIGINT), 0) AS v
  FROM pd ANTI JOIN bad USING (location_id, fetched_at, resp_id)
  WHERE date IS NOT NULL AND date BETWEEN DATE '2025-02-21' AND DATE '2025-02-27'
),
last_point AS (
  SELECT location_id, fetched_at, resp_id, date, metric, arg_max(v, pos) AS v FROM ok GROUP BY ALL
),
wide AS (
  SELECT location_id, fetched_at, date,
         coalesce(max(CASE WHEN metric = 'BUSINESS_IMPRESSIONS_DESKTOP_MAPS' THEN v END), 0) AS BUSINESS_IMPRESSIONS_DESKTOP_MAPS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_IMPRESSIONS_DESKTOP_SEARCH' THEN v END), 0) AS BUSINESS_IMPRESSIONS_DESKTOP_SEARCH,
         coalesce(max(CASE WHEN metric = 'BUSINESS_IMPRESSIONS_MOBILE_MAPS' THEN v END), 0) AS BUSINESS_IMPRESSIONS_MOBILE_MAPS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_IMPRESSIONS_MOBILE_SEARCH' THEN v END), 0) AS BUSINESS_IMPRESSIONS_MOBILE_SEARCH,
         coalesce(max(CASE WHEN metric = 'BUSINESS_CONVERSATIONS' THEN v END), 0) AS BUSINESS_CONVERSATIONS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_DIRECTION_REQUESTS' THEN v END), 0) AS BUSINESS_DIRECTION_REQUESTS,
         coalesce(max(CASE WHEN metric = 'CALL_CLICKS' THEN v END), 0) AS CALL_CLICKS,
         coalesce(max(CASE WHEN metric = 'WEBSITE_CLICKS' THEN v END), 0) AS WEBSITE_CLICKS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_BOOKINGS' THEN v END), 0) AS BUSINESS_BOOKINGS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_FOOD_ORDERS' THEN v END), 0) AS BUSINESS_FOOD_ORDERS,
         coalesce(max(CASE WHEN metric = 'BUSINESS_FOOD_MENU_CLICKS' THEN v END), 0) AS BUSINESS_FOOD_MENU_CLICKS
  FROM last_point GROUP BY location_id, fetched_at, date
),
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC) AS rn FROM wide
  ) WHERE rn = 1
),
-- A location that several accounts list counts once.
locs AS (
  SELECT * FROM (
    SELECT DISTINCT regexp_extract(account_id, '[^/]*$') AS account_id, regexp_extract(l.name, '[^/]*$') AS location_id,
           CASE WHEN l.title IS NULL OR l.title = '' THEN 'Unknown' ELSE l.title END AS location_title,
           l.storeCode AS store_code
    FROM (SELECT account_id, unnest(locations) AS l FROM listing_locations)
    WHERE coalesce(l.metadata.hasVoiceOfMerchant, false)
  )
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY account_id DESC, location_title DESC, store_code DESC NULLS LAST) = 1
)
SELECT CASE WHEN store_code IS NULL OR store_code = '' THEN 'unknown_store' ELSE store_code END AS store_id,
       l.account_id, n.location_id, l.location_title,
       CASE WHEN store_code IS NULL OR store_code = '' THEN 'unknown_store' ELSE store_code END AS store_code,
       true AS is_verified, n.date,
       n.BUSINESS_IMPRESSIONS_DESKTOP_MAPS, n.BUSINESS_IMPRESSIONS_DESKTOP_SEARCH, n.BUSINESS_IMPRESSIONS_MOBILE_MAPS, n.BUSINESS_IMPRESSIONS_MOBILE_SEARCH, n.BUSINESS_CONVERSATIONS, n.BUSINESS_DIRECTION_REQUESTS, n.CALL_CLICKS, n.WEBSITE_CLICKS, n.BUSINESS_BOOKINGS, n.BUSINESS_FOOD_ORDERS, n.BUSINESS_FOOD_MENU_CLICKS,
       TIMESTAMPTZ '2025-03-01 04:00:00+00' AS load_timestamp
FROM newest n JOIN locs l ON n.location_id = l.location_id
