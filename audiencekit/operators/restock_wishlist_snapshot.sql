-- For every contactable customer: the five most recently restocked ready or pre-order wishlisted items.
WITH {views}, items AS (
  SELECT DISTINCT w.user_id, w.item_id, coalesce(f.restocked_at, f.updated_at, f.created_at, TIMESTAMP '{as_of}') AS restocked
  FROM wishlists w JOIN contactable u ON u.user_id = w.user_id
  JOIN flags f ON f.item_id = w.item_id AND f.st IN ('ready', 'po') AND f.is_base
  LEFT JOIN item_products ip ON ip.item_id = f.item_id
  WHERE ip.po_deadline IS NULL OR ip.po_deadline >= CAST(TIMESTAMP '{as_of}' AS DATE)
), prices AS (
  SELECT f.item_id,
    min(CASE WHEN f.discount_price > 0 AND f.discount_price < ip.price AND trim(f.discount_name) <> '' AND f.discount_qty > 0
                  AND CAST(TIMESTAMP '{as_of}' AS DATE) BETWEEN f.discount_start_date AND f.discount_end_date
             THEN f.discount_price ELSE 0 END) AS discount_price,
    min(CASE WHEN f.st IN ('po', 'lpo', 'bo', 'bpo') AND ip.po_down_payment > 0 THEN ip.po_down_payment ELSE 0 END) AS down_payment,
    min(CASE WHEN ip.price > 0 THEN CAST((ip.price - ip.cogs) * 100 AS DOUBLE) / ip.price END) AS margin
  FROM flags f JOIN item_products ip ON ip.item_id = f.item_id GROUP BY f.item_id
)
SELECT i.user_id, row_number() OVER (PARTITION BY i.user_id ORDER BY i.restocked DESC, i.item_id)::INTEGER AS pos,
  i.item_id, i.restocked, p.discount_price, p.down_payment, p.margin
FROM items i LEFT JOIN prices p ON p.item_id = i.item_id
QUALIFY pos <= 5
