-- Wishlist pairs not listed in a live restock or pre-order email of the last 90 days.
WITH ann AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
)
SELECT DISTINCT w.user_id, w.item_id FROM wishlists w
WHERE NOT EXISTS (SELECT 1 FROM ann WHERE ann.user_id = w.user_id AND ann.item_text = CAST(w.item_id AS VARCHAR))
