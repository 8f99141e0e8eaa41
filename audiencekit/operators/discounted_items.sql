-- Discount profiles (named, sendable, starting) and the fill pool.
WITH d AS (
  SELECT c.item_id, ip.item_id IS NOT NULL AS has_product, ip.series_id, ip.price,
         c.discount_price, c.discount_start_date,
         (trim(c.discount_name) <> '' AND c.discount_end_date >= CAST(TIMESTAMP '{as_of}' AS DATE)) AS named,
         lower(trim(c.status)) = 'ready' AS ready
  FROM catalog_items c LEFT JOIN item_products ip ON ip.item_id = c.item_id
), s AS (
  SELECT *, coalesce(named AND ready AND has_product AND discount_price > 0 AND discount_price < price, false) AS sendable
  FROM d
)
SELECT DISTINCT profile, item_id FROM (
  SELECT 'named' AS profile, item_id FROM s WHERE named
  UNION ALL SELECT 'sendable', item_id FROM s WHERE sendable
  UNION ALL SELECT 'starting', item_id FROM s WHERE sendable AND discount_start_date = CAST(TIMESTAMP '{as_of}' AS DATE)
  UNION ALL SELECT 'fill_pool', item_id FROM s WHERE sendable AND series_id IS NOT NULL
)
