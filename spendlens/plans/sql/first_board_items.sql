-- Limited rollout: the ten eligible items with the smallest numeric item id.
SELECT * FROM eligible_board_items
ORDER BY TRY_CAST(item_id AS DECIMAL(38, 0)) NULLS LAST, item_id
LIMIT 10
