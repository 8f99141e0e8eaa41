-- Each customer's latest paid order line with its item's series and category.
WITH {views}
SELECT o.user_id, o.order_id, l.id AS line_id, l.item_id, ip.series_id, ip.category_id
FROM paid_orders o JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN (SELECT ip.* FROM item_products ip JOIN one_product USING (item_id)) ip ON ip.item_id = l.item_id
QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY o.created_at DESC, l.id, o.order_id) = 1
