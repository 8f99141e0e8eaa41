-- Restock audience and feed sizes for look-back windows of 7, 21, 30, 60 and 90 days.
WITH {views}, events_7 AS (
  SELECT j.log_id, j.item_id, j.created_at, j.is_restock, j.type, j.description, j.info,
    CASE WHEN json_type(j.info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.before_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.before_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(j.info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.after_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.after_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM (SELECT *, CASE WHEN json_valid(information) THEN information END AS info FROM stock_logs) j
), restocked_7 AS (
  SELECT e.item_id, max(e.created_at) AS event_at FROM events_7 e JOIN profiled p ON p.item_id = e.item_id AND p.is_ready_or_po
  WHERE e.is_restock = 1 AND lower(trim(e.type)) = 'increase'
    AND lower(e.description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(e.info) = 'OBJECT' AND e.before_qty = 0 AND e.after_qty > 0
    AND e.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 7 DAY
    AND e.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY e.item_id
), kept_7 AS (
  SELECT r.* FROM restocked_7 r
  WHERE NOT EXISTS (
    SELECT 1 FROM catalog_items c JOIN stock_logs s ON s.item_id = c.item_id
    WHERE c.item_id = r.item_id AND lower(trim(c.status)) = 'ready'
      AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
      AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
), announced_7 AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
), feed_7 AS (
  SELECT w.user_id, w.item_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY k.event_at DESC, w.item_id)::INTEGER AS pos,
    k.event_at AS restocked_at, p.price, p.discount_price, p.down_payment, p.margin
  FROM (SELECT DISTINCT user_id, item_id FROM wishlists) w
  JOIN kept_7 k ON k.item_id = w.item_id
  JOIN contactable u ON u.user_id = w.user_id
  JOIN profiled p ON p.item_id = w.item_id
  WHERE NOT EXISTS (SELECT 1 FROM announced_7 a WHERE a.user_id = w.user_id AND a.item_text = CAST(w.item_id AS VARCHAR))
)
, events_21 AS (
  SELECT j.log_id, j.item_id, j.created_at, j.is_restock, j.type, j.description, j.info,
    CASE WHEN json_type(j.info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.before_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.before_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(j.info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.after_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.after_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM (SELECT *, CASE WHEN json_valid(information) THEN information END AS info FROM stock_logs) j
), restocked_21 AS (
  SELECT e.item_id, max(e.created_at) AS event_at FROM events_21 e JOIN profiled p ON p.item_id = e.item_id AND p.is_ready_or_po
  WHERE e.is_restock = 1 AND lower(trim(e.type)) = 'increase'
    AND lower(e.description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(e.info) = 'OBJECT' AND e.before_qty = 0 AND e.after_qty > 0
    AND e.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 21 DAY
    AND e.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY e.item_id
), kept_21 AS (
  SELECT r.* FROM restocked_21 r
  WHERE NOT EXISTS (
    SELECT 1 FROM catalog_items c JOIN stock_logs s ON s.item_id = c.item_id
    WHERE c.item_id = r.item_id AND lower(trim(c.status)) = 'ready'
      AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
      AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
), announced_21 AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
), feed_21 AS (
  SELECT w.user_id, w.item_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY k.event_at DESC, w.item_id)::INTEGER AS pos,
    k.event_at AS restocked_at, p.price, p.discount_price, p.down_payment, p.margin
  FROM (SELECT DISTINCT user_id, item_id FROM wishlists) w
  JOIN kept_21 k ON k.item_id = w.item_id
  JOIN contactable u ON u.user_id = w.user_id
  JOIN profiled p ON p.item_id = w.item_id
  WHERE NOT EXISTS (SELECT 1 FROM announced_21 a WHERE a.user_id = w.user_id AND a.item_text = CAST(w.item_id AS VARCHAR))
)
, events_30 AS (
  SELECT j.log_id, j.item_id, j.created_at, j.is_restock, j.type, j.description, j.info,
    CASE WHEN json_type(j.info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.before_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.before_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(j.info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.after_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.after_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM (SELECT *, CASE WHEN json_valid(information) THEN information END AS info FROM stock_logs) j
), restocked_30 AS (
  SELECT e.item_id, max(e.created_at) AS event_at FROM events_30 e JOIN profiled p ON p.item_id = e.item_id AND p.is_ready_or_po
  WHERE e.is_restock = 1 AND lower(trim(e.type)) = 'increase'
    AND lower(e.description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(e.info) = 'OBJECT' AND e.before_qty = 0 AND e.after_qty > 0
    AND e.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 30 DAY
    AND e.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY e.item_id
), kept_30 AS (
  SELECT r.* FROM restocked_30 r
  WHERE NOT EXISTS (
    SELECT 1 FROM catalog_items c JOIN stock_logs s ON s.item_id = c.item_id
    WHERE c.item_id = r.item_id AND lower(trim(c.status)) = 'ready'
      AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
      AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
), announced_30 AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
), feed_30 AS (
  SELECT w.user_id, w.item_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY k.event_at DESC, w.item_id)::INTEGER AS pos,
    k.event_at AS restocked_at, p.price, p.discount_price, p.down_payment, p.margin
  FROM (SELECT DISTINCT user_id, item_id FROM wishlists) w
  JOIN kept_30 k ON k.item_id = w.item_id
  JOIN contactable u ON u.user_id = w.user_id
  JOIN profiled p ON p.item_id = w.item_id
  WHERE NOT EXISTS (SELECT 1 FROM announced_30 a WHERE a.user_id = w.user_id AND a.item_text = CAST(w.item_id AS VARCHAR))
)
, events_60 AS (
  SELECT j.log_id, j.item_id, j.created_at, j.is_restock, j.type, j.description, j.info,
    CASE WHEN json_type(j.info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.before_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.before_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(j.info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.after_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.after_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM (SELECT *, CASE WHEN json_valid(information) THEN information END AS info FROM stock_logs) j
), restocked_60 AS (
  SELECT e.item_id, max(e.created_at) AS event_at FROM events_60 e JOIN profiled p ON p.item_id = e.item_id AND p.is_ready_or_po
  WHERE e.is_restock = 1 AND lower(trim(e.type)) = 'increase'
    AND lower(e.description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(e.info) = 'OBJECT' AND e.before_qty = 0 AND e.after_qty > 0
    AND e.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 60 DAY
    AND e.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY e.item_id
), kept_60 AS (
  SELECT r.* FROM restocked_60 r
  WHERE NOT EXISTS (
    SELECT 1 FROM catalog_items c JOIN stock_logs s ON s.item_id = c.item_id
    WHERE c.item_id = r.item_id AND lower(trim(c.status)) = 'ready'
      AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
      AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
), announced_60 AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
), feed_60 AS (
  SELECT w.user_id, w.item_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY k.event_at DESC, w.item_id)::INTEGER AS pos,
    k.event_at AS restocked_at, p.price, p.discount_price, p.down_payment, p.margin
  FROM (SELECT DISTINCT user_id, item_id FROM wishlists) w
  JOIN kept_60 k ON k.item_id = w.item_id
  JOIN contactable u ON u.user_id = w.user_id
  JOIN profiled p ON p.item_id = w.item_id
  WHERE NOT EXISTS (SELECT 1 FROM announced_60 a WHERE a.user_id = w.user_id AND a.item_text = CAST(w.item_id AS VARCHAR))
)
, events_90 AS (
  SELECT j.log_id, j.item_id, j.created_at, j.is_restock, j.type, j.description, j.info,
    CASE WHEN json_type(j.info, '$.before_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.before_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.before_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.before_all_stock') AS BIGINT) END AS before_qty,
    CASE WHEN json_type(j.info, '$.after_all_stock') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT)
         WHEN json_type(j.info, '$.after_all_stock') = 'VARCHAR' AND regexp_full_match(json_extract_string(j.info, '$.after_all_stock'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(j.info, '$.after_all_stock') AS BIGINT) END AS after_qty
  FROM (SELECT *, CASE WHEN json_valid(information) THEN information END AS info FROM stock_logs) j
), restocked_90 AS (
  SELECT e.item_id, max(e.created_at) AS event_at FROM events_90 e JOIN profiled p ON p.item_id = e.item_id AND p.is_ready_or_po
  WHERE e.is_restock = 1 AND lower(trim(e.type)) = 'increase'
    AND lower(e.description) = lower('Increased via Insert Stock (Adjusment)')
    AND json_type(e.info) = 'OBJECT' AND e.before_qty = 0 AND e.after_qty > 0
    AND e.created_at >= CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - INTERVAL 90 DAY
    AND e.created_at < CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP)
  GROUP BY e.item_id
), kept_90 AS (
  SELECT r.* FROM restocked_90 r
  WHERE NOT EXISTS (
    SELECT 1 FROM catalog_items c JOIN stock_logs s ON s.item_id = c.item_id
    WHERE c.item_id = r.item_id AND lower(trim(c.status)) = 'ready'
      AND lower(s.description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
      AND s.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
), announced_90 AS (
  SELECT DISTINCT d.user_id, trim(CAST(x.value AS VARCHAR), '"') AS item_text
  FROM delivery_logs d, json_each(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) x
  WHERE d.feature IN ('po_ready', 'wishlist_back_in') AND lower(d.status) IN ('queued', 'sending', 'sent')
    AND d.user_id IS NOT NULL AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 90 DAY
    AND json_type(CASE WHEN json_valid(d.metadata) THEN json_extract(d.metadata, '$.item_ids') END) = 'ARRAY'
), feed_90 AS (
  SELECT w.user_id, w.item_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY k.event_at DESC, w.item_id)::INTEGER AS pos,
    k.event_at AS restocked_at, p.price, p.discount_price, p.down_payment, p.margin
  FROM (SELECT DISTINCT user_id, item_id FROM wishlists) w
  JOIN kept_90 k ON k.item_id = w.item_id
  JOIN contactable u ON u.user_id = w.user_id
  JOIN profiled p ON p.item_id = w.item_id
  WHERE NOT EXISTS (SELECT 1 FROM announced_90 a WHERE a.user_id = w.user_id AND a.item_text = CAST(w.item_id AS VARCHAR))
)
, all_feeds AS (SELECT 7::INTEGER AS days, user_id, pos FROM feed_7 UNION ALL SELECT 21::INTEGER AS days, user_id, pos FROM feed_21 UNION ALL SELECT 30::INTEGER AS days, user_id, pos FROM feed_30 UNION ALL SELECT 60::INTEGER AS days, user_id, pos FROM feed_60 UNION ALL SELECT 90::INTEGER AS days, user_id, pos FROM feed_90)
SELECT days, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
  (SELECT count(*) FROM (SELECT user_id FROM all_feeds f2 WHERE f2.days = f.days GROUP BY user_id HAVING count(*) > 10))::BIGINT AS capped_users,
  max(pos)::BIGINT AS max_items
FROM all_feeds f GROUP BY days
