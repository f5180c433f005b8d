-- Client dimension: the 22 board attributes per item, carried over 2024-12 .. 2025-03.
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
         list_filter(attrs, lambda x: x.id = 'text_mkrp4a0w')[1].text AS ga4_property_id,
         list_filter(attrs, lambda x: x.id = 'text_mkrwm3w0')[1].text AS gmb_location_id,
         list_filter(attrs, lambda x: x.id = 'numbers')[1].text AS monthly_ad_budget,
         list_filter(attrs, lambda x: x.id = 'dup__of_monthly_ad_budget5')[1].text AS fb_monthly_ad_budget,
         list_filter(attrs, lambda x: x.id = 'dup__of_fb_monthly_ad_budget')[1].text AS google_monthly_ad_budget,
         list_filter(attrs, lambda x: x.id = 'text3')[1].text AS clinic_owner_name,
         list_filter(attrs, lambda x: x.id = 'text7')[1].text AS clinic_owner_email,
         list_filter(attrs, lambda x: x.id = 'phone')[1].text AS main_client_phone_number,
         list_filter(attrs, lambda x: x.id = 'text8')[1].text AS meta_ad_account_id,
         list_filter(attrs, lambda x: x.id = 'text42')[1].text AS google_ad_id,
         list_filter(attrs, lambda x: x.id = 'formula')[1].text AS facebook_billing_url,
         list_filter(attrs, lambda x: x.id = 'status')[1].text AS client_status,
         list_filter(attrs, lambda x: x.id = 'status_1')[1].text AS main_client_type,
         list_filter(attrs, lambda x: x.id = 'status_124')[1].text AS client_type,
         list_filter(attrs, lambda x: x.id = 'date3')[1].text AS sale_date,
         list_filter(attrs, lambda x: x.id = 'date')[1].text AS welcome_call_date,
         list_filter(attrs, lambda x: x.id = 'timeline')[1].text AS initial_campaign_dates,
         list_filter(attrs, lambda x: x.id = 'numbers27')[1].text AS fb_mtd_spend,
         list_filter(attrs, lambda x: x.id = 'numbers62')[1].text AS google_mtd_spend,
         list_filter(attrs, lambda x: x.id = 'numbers2')[1].text AS cpl_goal,
         list_filter(attrs, lambda x: x.id = 'people__1')[1].text AS ars
  FROM kept WHERE len(attrs) > 0
),
history AS (
  SELECT id, client_name,
       cg_id,
       ga4_property_id,
       gmb_location_id,
       CASE WHEN monthly_ad_budget IS NULL OR trim(monthly_ad_budget) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(monthly_ad_budget) AS DOUBLE)) AS BIGINT) END AS monthly_ad_budget,
       CASE WHEN fb_monthly_ad_budget IS NULL OR trim(fb_monthly_ad_budget) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(fb_monthly_ad_budget) AS DOUBLE)) AS BIGINT) END AS fb_monthly_ad_budget,
       CASE WHEN google_monthly_ad_budget IS NULL OR trim(google_monthly_ad_budget) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(google_monthly_ad_budget) AS DOUBLE)) AS BIGINT) END AS google_monthly_ad_budget,
       clinic_owner_name,
       clinic_owner_email,
       main_client_phone_number,
       meta_ad_account_id,
       google_ad_id,
       facebook_billing_url,
       client_status,
       main_client_type,
       client_type,
       sale_date,
       welcome_call_date,
       initial_campaign_dates,
       CASE WHEN fb_mtd_spend IS NULL OR trim(fb_mtd_spend) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(fb_mtd_spend) AS DOUBLE)) AS BIGINT) END AS fb_mtd_spend,
       CASE WHEN google_mtd_spend IS NULL OR trim(google_mtd_spend) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(google_mtd_spend) AS DOUBLE)) AS BIGINT) END AS google_mtd_spend,
       CASE WHEN cpl_goal IS NULL OR trim(cpl_goal) = '' THEN 0 ELSE CAST(floor(TRY_CAST(trim(cpl_goal) AS DOUBLE)) AS BIGINT) END AS cpl_goal,
       ars,
       updated_at, extracted_at, report_month
  FROM cells
),
months AS (
  SELECT strftime(m, '%Y-%m') AS report_month
  FROM range(DATE '2024-12-01', DATE '2025-03-02', INTERVAL 1 MONTH) AS t(m)
),
ranked AS (
  SELECT h.* EXCLUDE (report_month), m.report_month,
         row_number() OVER (PARTITION BY h.id, m.report_month ORDER BY h.report_month DESC) AS rn
  FROM history h JOIN months m ON h.report_month <= m.report_month
)
SELECT id, client_name, cg_id, ga4_property_id, gmb_location_id, monthly_ad_budget, fb_monthly_ad_budget, google_monthly_ad_budget, clinic_owner_name, clinic_owner_email, main_client_phone_number, meta_ad_account_id, google_ad_id, facebook_billing_url, client_status, main_client_type, client_type, sale_date, welcome_call_date, initial_campaign_dates, fb_mtd_spend, google_mtd_spend, cpl_goal, ars,
       updated_at, extracted_at, report_month,
       CAST(strptime(report_month || '-01', '%Y-%m-%d') AS DATE) AS report_month_date
FROM ranked WHERE rn = 1
