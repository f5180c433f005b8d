-- Budget history: the last snapshot per board item and UTC extraction month.
WITH snaps AS (
  SELECT *,
         strftime(timezone('UTC', extracted_at), '%Y-%m') AS report_month,
         row_number() OVER (
           PARTITION BY id, strftime(timezone('UTC', extracted_at), '%Y-%m')
           ORDER BY extracted_at DESC, updated_at DESC NULLS LAST, column_values DESC NULLS LAST
         ) AS rn
  FROM board_snapshots
),
kept AS (
  SELECT *,
         CASE WHEN json_valid(column_values) AND json_type(column_values) = 'ARRAY'
              THEN from_json(column_values, '[{"id":"VARCHAR","text":"VARCHAR"}]') END AS attrs
  FROM snaps WHERE rn = 1
),
cells AS (
  SELECT id, name AS client_name, updated_at, extracted_at, report_month,
         list_filter(attrs, lambda x: x.id = 'text25')[1].text AS cg_id,
         list_filter(attrs, lambda x: x.id = 'numbers')[1].text AS b1,
         list_filter(attrs, lambda x: x.id = 'dup__of_monthly_ad_budget5')[1].text AS b2,
         list_filter(attrs, lambda x: x.id = 'dup__of_fb_monthly_ad_budget')[1].text AS b3
  FROM kept WHERE len(attrs) > 0
)
SELECT id, client_name, cg_id,
       CASE WHEN b1 IS NULL OR trim(b1) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(b1) AS DOUBLE)) AS BIGINT) END AS monthly_ad_budget,
       CASE WHEN b2 IS NULL OR trim(b2) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(b2) AS DOUBLE)) AS BIGINT) END AS fb_monthly_ad_budget,
       CASE WHEN b3 IS NULL OR trim(b3) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(b3) AS DOUBLE)) AS BIGINT) END AS google_monthly_ad_budget,
       updated_at, extracted_at, report_month
FROM cells
