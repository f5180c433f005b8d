-- Board items in an included, not excluded group and with a client key.
SELECT item_id, item_name, group_id, cg_id FROM board_items
WHERE group_id IN ('topics', 'new_group29179', 'group_mkq2a1') AND group_id NOT IN ('group_mkx0c7') AND cg_id IS NOT NULL
