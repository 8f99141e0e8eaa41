-- Six popular public ready items from the category of the customer's latest completed purchase.
WITH {views}, anchor AS (
  SELECT o.user_id, l.item_id, ip.series_id, ip.category_id
  FROM paid_loose_orders o JOIN order_lines l ON l.order_id = o.order_id
  JOIN (SELECT ip.* FROM item_products ip JOIN one_product USING (item_id)) ip ON ip.item_id = l.item_id
  WHERE o.completed_at IS NOT NULL AND l.ordered = 1 AND l.cancelled_quantity < l.quantity
    AND (ip.series_id > 0 OR ip.category_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY o.completed_at DESC, o.created_at DESC, l.id) = 1
), pool AS (
  SELECT c.*, coalesce(s.score, 0) AS score FROM profiled c LEFT JOIN scores s ON s.item_id = c.item_id WHERE c.is_public_ready
), known AS (
  SELECT user_id, item_id FROM wishlists
  UNION SELECT o.user_id, l.item_id FROM paid_loose_orders o JOIN order_lines l ON l.order_id = o.order_id WHERE l.ordered = 1
), by_series AS (
  SELECT a.user_id, p.item_id,
    row_number() OVER (PARTITION BY a.user_id ORDER BY p.score DESC,
      coalesce(p.updated_at, p.created_at, TIMESTAMP '{as_of}') DESC, p.item_id)::INTEGER AS pos
  FROM anchor a JOIN pool p ON p.series_id = a.series_id AND a.series_id > 0 AND p.item_id <> a.item_id
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = a.user_id AND k.item_id = p.item_id)
  QUALIFY pos <= 6
), by_category AS (
  SELECT a.user_id, p.item_id,
    row_number() OVER (PARTITION BY a.user_id ORDER BY p.score DESC, p.updated_at DESC NULLS LAST, p.item_id)::INTEGER AS pos
  FROM anchor a JOIN pool p ON p.category_id = a.category_id AND p.item_id <> a.item_id
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.user_id = a.user_id AND k.item_id = p.item_id)
  QUALIFY pos <= 6
)
SELECT user_id, pos, item_id FROM by_category
