-- One row per board item, attribute and unbroken run of equal text, with the time from and to which it held.
WITH attributes(attribute, attribute_id) AS (
  VALUES ('cg_id', 'text25'),
         ('ga4_property_id', 'text_mkrp4a0w'),
         ('gmb_location_id', 'text_mkrwm3w0'),
         ('monthly_ad_budget', 'numbers'),
         ('fb_monthly_ad_budget', 'dup__of_monthly_ad_budget5'),
         ('google_monthly_ad_budget', 'dup__of_fb_monthly_ad_budget'),
         ('clinic_owner_name', 'text3'),
         ('clinic_owner_email', 'text7'),
         ('main_client_phone_number', 'phone'),
         ('meta_ad_account_id', 'text8'),
         ('google_ad_id', 'text42'),
         ('facebook_billing_url', 'formula'),
         ('client_status', 'status'),
         ('main_client_type', 'status_1'),
         ('client_type', 'status_124'),
         ('sale_date', 'date3'),
         ('welcome_call_date', 'date'),
         ('initial_campaign_dates', 'timeline'),
         ('fb_mtd_spend', 'numbers27'),
         ('google_mtd_spend', 'numbers62'),
         ('cpl_goal', 'numbers2'),
         ('ars', 'people__1')
),
parsed AS (
  SELECT *, CASE WHEN json_valid(column_values) AND json_type(column_values) = 'ARRAY'
                 THEN from_json(column_values, '[{"id":"VARCHAR","text":"VARCHAR"}]') END AS attrs
  FROM board_snapshots
),
counted AS (
  SELECT * FROM parsed WHERE len(attrs) > 0
  QUALIFY row_number() OVER (PARTITION BY id, extracted_at ORDER BY updated_at DESC NULLS LAST, column_values DESC, name DESC) = 1
),
cells AS (
  SELECT id, extracted_at, attribute, list_filter(attrs, lambda x: x.id = attribute_id)[1].text AS value,
         row_number() OVER (PARTITION BY id, attribute ORDER BY extracted_at) AS place
  FROM counted, attributes
),
-- Cells of one run differ in place by as much as in place among the cells of their value.
runs AS (
  SELECT id, attribute, value, min(extracted_at) AS valid_from, count(*) AS snapshots
  FROM (SELECT *, place - row_number() OVER (PARTITION BY id, attribute, value ORDER BY extracted_at) AS run FROM cells)
  GROUP BY id, attribute, value, run
)
SELECT id, (SELECT max_by(name, extracted_at) FROM counted c WHERE c.id = r.id) AS client_name, attribute, value, valid_from,
       lead(valid_from) OVER (PARTITION BY id, attribute ORDER BY valid_from) AS valid_to, snapshots
FROM runs r
