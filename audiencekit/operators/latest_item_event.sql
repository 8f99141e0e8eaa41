-- Newest qualifying restock time per item over the whole stock log.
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
)
SELECT item_id, max(created_at) AS event_at FROM v
WHERE is_restock = 1 AND lower(trim(type)) = 'increase'
    AND lower(description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(info) = 'OBJECT' AND before_qty = 0 AND after_qty > 0
GROUP BY item_id
