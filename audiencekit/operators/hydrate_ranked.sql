-- Display rows for each customer's 12 best open wishlisted items.
WITH {views}, ranked AS (
  SELECT w.user_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY c.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id)::INTEGER AS pos,
    w.item_id
  FROM wishlists w JOIN catalog c ON c.item_id = w.item_id AND c.is_open
  QUALIFY pos <= 12
)
SELECT r.user_id, r.item_id, r.pos, c.name, c.url, c.image_url, c.price, c.status, c.manufacturer, c.series_name
FROM ranked r JOIN catalog c ON c.item_id = r.item_id
