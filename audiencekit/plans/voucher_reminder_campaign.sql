-- Unspent vouchers that expire within a week, with every item they can still buy.
WITH {views}, r AS (
  SELECT voucher_id, rule_type, trim(unnest(CASE
    WHEN trim(rule_value) LIKE '[%]' AND json_valid(rule_value) THEN CAST(json(rule_value) AS VARCHAR[]) ELSE [rule_value] END)) AS value,
    row_number() OVER () AS rule_no
  FROM voucher_rules
), v AS (
  SELECT * FROM vouchers WHERE is_active = 1 AND len(list_filter(claims, lambda c: c.used_at IS NOT NULL)) = 0
    AND expired_at > TIMESTAMP '{as_of}' AND expired_at <= TIMESTAMP '{as_of}' + INTERVAL 7 DAY
), owners AS (
  SELECT DISTINCT v.id AS voucher_id, u.user_id FROM v JOIN r ON r.voucher_id = v.id AND r.rule_type = 'user'
  JOIN contactable u ON CAST(u.user_id AS VARCHAR) = r.value
), pairs AS (
  SELECT o.voucher_id, o.user_id, w.item_id FROM owners o JOIN wishlists w ON w.user_id = o.user_id
  UNION
  SELECT o.voucher_id, o.user_id, TRY_CAST(r.value AS BIGINT) FROM owners o JOIN r ON r.voucher_id = o.voucher_id AND r.rule_type = 'item_id'
), passed AS (
  SELECT p.*, i.price, i.st, i.created_at, i.margin FROM pairs p JOIN profiled i ON i.item_id = p.item_id AND i.is_open
), failed AS (
  SELECT p.voucher_id, p.item_id, r.rule_no FROM passed p JOIN r ON r.voucher_id = p.voucher_id
  WHERE r.rule_type IN ('item_id', 'item_type', 'item_age_min', 'gp_ratio_min')
  GROUP BY p.voucher_id, p.item_id, r.rule_no
  HAVING NOT coalesce(bool_or(CASE r.rule_type
    WHEN 'item_id' THEN r.value = CAST(p.item_id AS VARCHAR)
    WHEN 'item_type' THEN lower(r.value) = p.st
    WHEN 'item_age_min' THEN p.created_at <= TIMESTAMP '{as_of}' - to_days(TRY_CAST(r.value AS INTEGER))
    ELSE p.margin >= TRY_CAST(r.value AS DOUBLE) END), false)
)
SELECT DISTINCT 'voucher-reminder-' || CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS VARCHAR) || '-user-' || p.user_id AS job_id,
  p.user_id, p.voucher_id, p.item_id, v.code, v.expired_at, p.price, least(p.price * v.amount // 100, v.max_discount) AS saving
FROM passed p JOIN v ON v.id = p.voucher_id
WHERE p.price >= v.min_purchase AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.voucher_id = p.voucher_id AND f.item_id = p.item_id)
