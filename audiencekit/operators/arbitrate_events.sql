-- Last week's restocked items, minus ready items converted from pre-order in the last 7 days.
WITH j AS (
  SELECT log_id, item_id, created_at, is_restock, type, description,
    CASE WHEN json_valid(information) THEN information END AS info
  FROM stock_logs
), v AS (
  SELECT *,
    CASE WHEN json_type(info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(info, '$.before_all_stock') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(info, '$.before_all_stock'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(info, '$.after_all_stock') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(info, '$.after_all_stock'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM j
), week AS (
  SELECT item_id, max(created_at) AS event_at FROM v
  WHERE is_restock = 1 AND lower(trim(type)) = 'increase'
    AND lower(description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(info) = 'OBJECT' AND before_qty = 0 AND after_qty > 0 AND created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 7 DAY
    AND created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY item_id
)
SELECT w.item_id, w.event_at FROM week w
WHERE NOT EXISTS (
  SELECT 1 FROM catalog_items c, stock_logs s
  WHERE c.item_id = w.item_id AND lower(trim(c.status)) = 'ready'
    AND s.item_id = w.item_id
    AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
    AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY
)
