-- Outcome per board item of a KPI sync, from the write receipts.
WITH delivered AS (
  SELECT item_id, count(DISTINCT column_id) AS n FROM cell_receipts
  WHERE http_status = 200 AND NOT coalesce(has_errors, false) AND column_id IN ('numbers4', 'numeric9', 'numeric0', 'numbers01', 'numbers49', 'numbers27', 'numbers04', 'numbers3', 'date_mkwars37')
  GROUP BY item_id
),
j AS (
  SELECT b.item_id, b.cg_id, b.group_id, coalesce(d.n, 0) AS n,
         EXISTS (SELECT 1 FROM client_kpis k WHERE k.cgid = b.cg_id) AS has_kpis
  FROM board_items b LEFT JOIN delivered d ON b.item_id = d.item_id
),
s AS (
  SELECT item_id, cg_id, n,
         CASE WHEN NOT coalesce(group_id IN ('topics', 'new_group29179', 'group_mkq2a1') AND group_id NOT IN ('group_mkx0c7'), false) THEN 'filtered_out'
              WHEN cg_id IS NULL THEN 'no_cgid'
              WHEN NOT has_kpis THEN 'no_data'
              WHEN n = 9 THEN 'success'
              ELSE 'failed' END AS status
  FROM j
)
SELECT item_id, cg_id, status, CAST(CASE WHEN status IN ('success', 'failed') THEN n ELSE 0 END AS INTEGER) AS cells_delivered FROM s
