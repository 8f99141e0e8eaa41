-- Discount email grid: up to 12 discounted wishlist items, then up to 12 series fill items.
WITH {views}, fill AS (
  SELECT i.user_id, p.item_id,
    row_number() OVER (PARTITION BY i.user_id ORDER BY coalesce(p.view_count, 0) DESC,
      coalesce(p.updated_at, p.created_at, TIMESTAMP '{as_of}') DESC, CAST(p.item_id AS VARCHAR)) AS rk
  FROM (SELECT DISTINCT w.user_id, d.series_id FROM wishlists w
        JOIN discount_rows d ON d.item_id = w.item_id AND d.is_named AND d.series_id IS NOT NULL) i
  JOIN (SELECT DISTINCT item_id, series_id, view_count, updated_at, created_at FROM discount_rows
        WHERE is_sendable AND series_id IS NOT NULL) p ON p.series_id = i.series_id
  WHERE NOT EXISTS (SELECT 1 FROM wishlists w2 WHERE w2.user_id = i.user_id AND w2.item_id = p.item_id)
  QUALIFY row_number() OVER (PARTITION BY i.user_id, p.item_id ORDER BY p.series_id) = 1
),
wished AS (
  SELECT w.user_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY s.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id) AS pos,
    w.item_id
  FROM wishlists w JOIN (SELECT DISTINCT item_id, view_count FROM discount_rows WHERE is_sendable) s ON s.item_id = w.item_id
  QUALIFY pos <= 12
), filled AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rk) AS pos, item_id FROM fill
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rk) <= 12
), both_lists AS (
  SELECT user_id, 1 AS src, pos, item_id FROM wished UNION ALL SELECT user_id, 2, pos, item_id FROM filled
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY src, pos)::INTEGER AS pos, item_id, src = 1 AS is_wishlisted
FROM both_lists
