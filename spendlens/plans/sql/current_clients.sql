-- One mapping row per client key: greatest month, latest extraction, smallest id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY cg_id ORDER BY report_month DESC, extracted_at DESC, id ASC) AS rn
  FROM client_mapping WHERE cg_id IS NOT NULL
) WHERE rn = 1
