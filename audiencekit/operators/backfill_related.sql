-- Cart-email recommendations: related items, then most viewed, for customers whose last order has a name.
WITH {views}, anchor AS (
  SELECT o.user_id, l.item_id, ip.series_id, ip.category_id
  FROM paid_orders o JOIN order_lines l ON l.order_id = o.order_id
  LEFT JOIN (SELECT ip.* FROM item_products ip JOIN one_product USING (item_id)) ip ON ip.item_id = l.item_id
  QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, l.id, o.order_id) = 1
), related AS (
  SELECT a.user_id, c.item_id,
    row_number() OVER (PARTITION BY a.user_id ORDER BY coalesce(c.series_id = a.series_id, false) DESC,
      c.view_count DESC NULLS LAST, c.updated_at DESC NULLS LAST, c.item_id)::INTEGER AS pos
  FROM anchor a JOIN catalog c ON c.is_open AND (c.series_id = a.series_id OR c.category_id = a.category_id)
  WHERE c.item_id <> a.item_id
    AND NOT EXISTS (SELECT 1 FROM cart_lines cl WHERE cl.user_id = a.user_id AND cl.item_id = c.item_id)
    AND NOT EXISTS (SELECT 1 FROM paid_orders po JOIN order_lines pl ON pl.order_id = po.order_id
                    WHERE po.user_id = a.user_id AND pl.item_id = c.item_id)
  QUALIFY pos <= 3
),
named AS (
  SELECT user_id FROM history
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY pos DESC) = 1 AND name <> '' AND name <> 'Item'
), customers AS (SELECT DISTINCT user_id FROM history),
src AS (
  SELECT user_id, 1 AS prio, pos, item_id FROM related
  UNION ALL SELECT u.user_id, 2, m.pos, m.item_id FROM customers u CROSS JOIN most_viewed m
), best AS (
  SELECT s.user_id, s.item_id, min(s.prio * 1000 + s.pos) AS k FROM src s
  JOIN customers u ON u.user_id = s.user_id JOIN named n ON n.user_id = s.user_id
  GROUP BY s.user_id, s.item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY k)::INTEGER AS pos, item_id FROM best
QUALIFY pos <= 3
