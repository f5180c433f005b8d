-- One row per listing account over all account pages.
SELECT a.name AS account_name, regexp_extract(a.name, '[^/]*$') AS account_id
FROM (SELECT unnest(accounts) AS a FROM listing_accounts)
