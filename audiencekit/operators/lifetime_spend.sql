-- Lifetime spend over paid orders per customer; 0 and NULL when none.
WITH paid AS (
  SELECT user_id, total_price + remaining AS amount, created_at FROM shop_orders
  WHERE lower(trim(status)) NOT IN ('not paid', 'cancelled', 'canceled')
)
SELECT u.user_id, coalesce(sum(p.amount), 0)::BIGINT AS spend, max(p.created_at) AS last_order_at
FROM app_users u LEFT JOIN paid p ON p.user_id = u.user_id
GROUP BY u.user_id
