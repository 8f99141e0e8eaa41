-- The shop's 12 most viewed open items for each cart customer, minus items they bought, carted or wishlisted.
WITH {views}, top12 AS (
  SELECT item_id FROM catalog WHERE is_open
  QUALIFY row_number() OVER (ORDER BY view_count DESC NULLS LAST, updated_at DESC NULLS LAST, item_id) <= 12
), cand AS (SELECT u.user_id, t.item_id FROM (SELECT DISTINCT user_id FROM cart_lines) u CROSS JOIN top12 t)
SELECT c.user_id, c.item_id FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM wishlists w WHERE w.user_id = c.user_id AND w.item_id = c.item_id)
  AND NOT EXISTS (SELECT 1 FROM cart_lines l WHERE l.user_id = c.user_id AND l.item_id = c.item_id)
  AND NOT EXISTS (SELECT 1 FROM paid_orders o JOIN order_lines ol ON ol.order_id = o.order_id
                  WHERE o.user_id = c.user_id AND ol.item_id = c.item_id)
