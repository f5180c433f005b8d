-- Spend accounts of a client key that its 2025-03 board record does not list.
WITH board AS (
  SELECT cg_id AS cgid,
         list_sort(list_distinct(list(CASE WHEN starts_with(meta_ad_account_id, 'act_') THEN substr(meta_ad_account_id, 5)
                                           ELSE meta_ad_account_id END))) AS board_accounts
  FROM client_mapping
  WHERE report_month = '2025-03' AND cg_id IS NOT NULL AND meta_ad_account_id IS NOT NULL
    AND (CASE WHEN starts_with(meta_ad_account_id, 'act_') THEN substr(meta_ad_account_id, 5) ELSE meta_ad_account_id END) <> ''
  GROUP BY cg_id
),
pairs AS (
  SELECT cgid, account_id, CAST(sum(CAST(total_spend AS DECIMAL(20, 2))) AS DOUBLE) AS total_spend
  FROM meta_ads_daily GROUP BY cgid, account_id
)
SELECT p.cgid, p.account_id, coalesce(b.board_accounts, []) AS board_accounts, p.total_spend
FROM pairs p LEFT JOIN board b ON p.cgid = b.cgid
WHERE NOT list_contains(coalesce(b.board_accounts, []),
                        CASE WHEN starts_with(p.account_id, 'act_') THEN substr(p.account_id, 5) ELSE p.account_id END)
