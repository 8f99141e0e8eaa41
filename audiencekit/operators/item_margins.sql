-- Gross margin percent per product row, multiply first.
SELECT item_id, price,
  CASE WHEN cogs IS NULL OR price IS NULL OR price <= 0 THEN NULL
       ELSE CAST((price - cogs) * 100 AS DOUBLE) / price END AS margin
FROM item_products
