-- Each customer's 12 most viewed wishlisted items with a sendable discount.
WITH {views}, sendable AS (SELECT DISTINCT item_id, view_count FROM discount_rows WHERE is_sendable)
SELECT w.user_id,
  row_number() OVER (PARTITION BY w.user_id ORDER BY s.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id)::INTEGER AS pos,
  w.item_id, true AS is_wishlisted
FROM wishlists w JOIN sendable s ON s.item_id = w.item_id
QUALIFY pos <= 12
