-- The four order-status profiles, one row per passing (profile, order).
WITH o AS (SELECT order_id, lower(trim(status)) AS st FROM shop_orders)
SELECT 'paid' AS profile, order_id FROM o WHERE st IS NOT NULL AND st NOT IN ('not paid', 'cancelled', 'canceled')
UNION ALL SELECT 'paid_loose', order_id FROM o WHERE st IS NOT NULL AND st NOT IN ('not paid', 'cancelled')
UNION ALL SELECT 'not_cancelled', order_id FROM o WHERE st IS NULL OR st NOT IN ('cancelled', 'canceled')
UNION ALL SELECT 'fulfilled', order_id FROM o WHERE st IN ('shipping', 'shipped')
