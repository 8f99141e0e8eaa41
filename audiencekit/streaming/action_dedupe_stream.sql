-- One stored row per distinct action id.
SELECT DISTINCT ON (action_id) action_id, user_id, item_id, action, weight, created_at FROM item_actions
