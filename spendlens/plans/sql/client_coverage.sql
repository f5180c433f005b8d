-- Clients with attribution rows and their date extent, plus active clients with none.
SELECT 'present' AS kind, cgid, client_name, CAST(count(*) AS BIGINT) AS rows,
       min(report_date) AS first_date, max(report_date) AS last_date
FROM meta_spend_leads WHERE cgid IS NOT NULL GROUP BY cgid, client_name
UNION ALL
SELECT 'missing', cg_id, client_name, CAST(0 AS BIGINT), CAST(NULL AS DATE), CAST(NULL AS DATE)
FROM current_clients
WHERE client_status = 'Active' AND cg_id NOT IN (SELECT cgid FROM meta_spend_leads WHERE cgid IS NOT NULL)
