-- 14-day trending score per item from action kinds; repeated action ids count once.
WITH a AS (SELECT DISTINCT ON (action_id) * FROM item_actions WHERE created_at > TIMESTAMP '{as_of}' - INTERVAL 14 DAY)
SELECT item_id, sum(CASE lower(trim(action)) WHEN 'view' THEN 1 WHEN 'wishlist' THEN 3 WHEN 'cart' THEN 5
                                          WHEN 'bought' THEN 10 ELSE 0 END)::BIGINT AS score
FROM a GROUP BY item_id
HAVING score > 0
