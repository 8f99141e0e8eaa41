-- Up to twelve discounted items from series the customer follows and has not wishlisted.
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
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rk)::INTEGER AS pos, item_id, false AS is_wishlisted
FROM fill QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rk) <= 12
