-- Per owner, the live unused high-tier restock voucher (code WBI8-...) that expires last.
WITH owners AS (
  SELECT voucher_id, TRY_CAST(regexp_replace(rule_value, '^\s+|\s+$', '', 'g') AS BIGINT) AS user_id
  FROM voucher_rules WHERE rule_type = 'user'
), live AS (
  SELECT v.id, v.code, v.expired_at FROM vouchers v
  WHERE v.code LIKE 'WBI8-%' AND v.is_active = 1 AND (v.expired_at IS NULL OR v.expired_at > TIMESTAMP '{as_of}')
    AND NOT coalesce(list_bool_or(list_transform(v.claims, lambda c: c.used_at IS NOT NULL)), false)
)
SELECT o.user_id, l.id AS voucher_id, l.code, l.expired_at
FROM live l JOIN owners o ON o.voucher_id = l.id WHERE o.user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.user_id ORDER BY l.expired_at DESC NULLS LAST, l.id DESC) = 1
