-- Nine outgoing KPI cells per eligible board item with KPIs.
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers4' AS column_id, '"' || CAST(k.fb_leads_2_days AS VARCHAR) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numeric9' AS column_id, '"' || CAST(k.fb_leads_7_days AS VARCHAR) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numeric0' AS column_id, '"' || CAST(k.fb_leads_30_days AS VARCHAR) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers01' AS column_id, '"' || printf('%.2f', k.fb_cpl_7_days) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers49' AS column_id, '"' || printf('%.2f', k.fb_cpl_30_days) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers27' AS column_id, '"' || printf('%.2f', k.fb_mtd_spend) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers04' AS column_id, '"' || printf('%.2f', k.fb_last_month_spend) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'numbers3' AS column_id, '"' || printf('%.2f', k.fb_spend_30_days) || '"' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
UNION ALL
SELECT '7000000001' AS board_id, i.item_id, i.cg_id, 'date_mkwars37' AS column_id, '{"date":"' || strftime(k.as_of_date, '%Y-%m-%d') || '"}' AS value
FROM eligible_board_items i JOIN client_kpis k ON i.cg_id = k.cgid
