-- Each customer's four most viewed sellable cart items.
WITH {views}
SELECT l.user_id,
  row_number() OVER (PARTITION BY l.user_id ORDER BY f.view_count DESC NULLS LAST, l.created_at DESC, l.item_id, l.cart_line_id)::INTEGER AS pos,
  l.item_id
FROM cart_lines l JOIN flags f ON f.item_id = l.item_id AND f.is_base
QUALIFY pos <= 4
