-- Board items not extracted for more than 31 days before 2025-03-01.
WITH last AS (
  SELECT id, max(extracted_at) AS last_extracted_at, arg_max(name, (extracted_at, name)) AS name
  FROM board_snapshots GROUP BY id
)
SELECT id, name, last_extracted_at,
       CAST(date_diff('day', CAST(timezone('UTC', last_extracted_at) AS DATE), DATE '2025-03-01') AS INTEGER) AS days_since
FROM last
WHERE date_diff('day', CAST(timezone('UTC', last_extracted_at) AS DATE), DATE '2025-03-01') > 31
