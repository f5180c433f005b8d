-- One row per dated value of every performance response, numbered in response order.
WITH flat AS (
  SELECT location_id, fetched_at,
         flatten(list_transform(coalesce(multiDailyMetricTimeSeries, []), lambda o:
           flatten(list_transform(coalesce(o.dailyMetricTimeSeries, []), lambda s:
             list_transform(coalesce(s.timeSeries.datedValues, []), lambda v:
               {'metric': s.dailyMetric, 'y': v.date.year, 'm': v.date.month, 'd': v.date.day, 'value': v.value}))))) AS pts
  FROM listing_responses
),
p AS (
  SELECT location_id, fetched_at, unnest(range(1, len(pts) + 1)) AS position, unnest(pts) AS pt FROM flat
)
SELECT location_id, fetched_at, CAST(position AS INTEGER) AS position, pt.metric AS metric,
       TRY_CAST(printf('%04d-%02d-%02d', pt.y, pt.m, pt.d) AS DATE) AS date, pt.value AS value
FROM p
WHERE TRY_CAST(printf('%04d-%02d-%02d', pt.y, pt.m, pt.d) AS DATE) IS NOT NULL
