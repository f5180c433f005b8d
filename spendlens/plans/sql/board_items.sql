-- One row per board item of every page that is not an error page.
WITH items AS (
  SELECT unnest(b.items_page.items) AS item
  FROM (SELECT unnest(data.boards) AS b FROM board_pages
        WHERE data IS NOT NULL AND coalesce(len(errors), 0) = 0)
),
k AS (
  SELECT item, list_filter(item.column_values, lambda x: x.id = 'text25' AND x.value IS NOT NULL AND x.value <> '')[1].value AS v
  FROM items
)
SELECT item.id AS item_id, item.name AS item_name, item."group".id AS group_id, item."group".title AS group_title,
       CASE WHEN json_valid(v) AND json_type(v) = 'VARCHAR' THEN nullif(json_extract_string(v, '$'), '') END AS cg_id
FROM k
