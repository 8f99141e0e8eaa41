-- For each bought item, the six sellable items that most of its buyers also bought.
WITH {views}, bought AS (
  SELECT DISTINCT o.user_id, l.item_id FROM paid_loose_orders o JOIN order_lines l ON l.order_id = o.order_id WHERE l.ordered = 1
), counts AS (
  SELECT a.item_id, b.item_id AS related_item_id, count(*) AS customers
  FROM bought a JOIN bought b ON b.user_id = a.user_id AND b.item_id <> a.item_id
  JOIN profiled p ON p.item_id = b.item_id AND p.is_public_ready
  GROUP BY a.item_id, b.item_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY customers DESC, related_item_id)::INTEGER AS pos, related_item_id, customers
FROM counts QUALIFY pos <= 6
