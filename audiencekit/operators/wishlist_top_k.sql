-- Each customer's 12 most viewed open wishlisted items.
WITH {views}
SELECT w.user_id,
  row_number() OVER (PARTITION BY w.user_id ORDER BY c.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id)::INTEGER AS pos,
  w.item_id
FROM wishlists w JOIN catalog c ON c.item_id = w.item_id AND c.is_open
QUALIFY pos <= 12
