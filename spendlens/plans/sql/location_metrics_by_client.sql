-- Loaded listing metrics with every mapping row of their location.
SELECT d.*, m.cg_id, m.client_name, m.report_month
FROM location_daily d LEFT JOIN client_mapping m ON d.location_id = m.gmb_location_id
