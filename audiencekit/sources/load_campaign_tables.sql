-- Rows read, kept and quarantined per shop table by the validating load.
WITH c AS (
  SELECT 'app_users' AS table_name, (SELECT count(*) FROM app_users)::BIGINT AS rows_read, (SELECT count(*) FROM app_users WHERE user_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'catalog_items' AS table_name, (SELECT count(*) FROM catalog_items)::BIGINT AS rows_read, (SELECT count(*) FROM catalog_items WHERE item_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'item_products' AS table_name, (SELECT count(*) FROM item_products)::BIGINT AS rows_read, (SELECT count(*) FROM item_products WHERE item_id IN (SELECT item_id FROM item_products WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) = 1))::BIGINT AS rows_kept
  UNION ALL SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders)::BIGINT AS rows_read, (SELECT count(*) FROM shop_orders WHERE order_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'order_lines' AS table_name, (SELECT count(*) FROM order_lines)::BIGINT AS rows_read, (SELECT count(*) FROM order_lines WHERE id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'wishlists' AS table_name, (SELECT count(*) FROM wishlists)::BIGINT AS rows_read, (SELECT count(*) FROM wishlists WHERE wishlist_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'cart_lines' AS table_name, (SELECT count(*) FROM cart_lines)::BIGINT AS rows_read, (SELECT count(*) FROM cart_lines WHERE cart_line_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'item_actions' AS table_name, (SELECT count(*) FROM item_actions)::BIGINT AS rows_read, (SELECT count(DISTINCT action_id) FROM item_actions WHERE action_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'stock_logs' AS table_name, (SELECT count(*) FROM stock_logs)::BIGINT AS rows_read, (SELECT count(*) FROM stock_logs WHERE log_id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'delivery_logs' AS table_name, (SELECT count(*) FROM delivery_logs)::BIGINT AS rows_read, (SELECT count(*) FROM delivery_logs WHERE id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'vouchers' AS table_name, (SELECT count(*) FROM vouchers)::BIGINT AS rows_read, (SELECT count(*) FROM vouchers WHERE id IS NOT NULL)::BIGINT AS rows_kept
  UNION ALL SELECT 'voucher_rules' AS table_name, (SELECT count(*) FROM voucher_rules)::BIGINT AS rows_read, (SELECT count(*) FROM voucher_rules WHERE voucher_id IS NOT NULL)::BIGINT AS rows_kept
)
SELECT table_name, rows_read, rows_kept, rows_read - rows_kept AS rows_quarantined FROM c
