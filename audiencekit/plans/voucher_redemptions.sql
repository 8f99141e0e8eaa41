-- Personal vouchers per campaign, percent and month: issued, claimed, used, expired without use.
WITH v AS (
  SELECT *, len(list_filter(claims, lambda c: c.used_at IS NOT NULL)) > 0 AS is_used
  FROM vouchers WHERE id IN (SELECT voucher_id FROM voucher_rules WHERE rule_type = 'user')
)
SELECT CASE WHEN code LIKE 'WBI8-%' OR code LIKE 'WBI6-%' THEN 'restock' WHEN code LIKE 'ANV%' THEN 'anniversary'
            WHEN code LIKE 'WB%' THEN 'winback' ELSE 'birthday' END AS campaign,
  amount AS percent, CAST(date_trunc('month', start_at) AS DATE) AS month, count(*) AS issued,
  count(*) FILTER (len(claims) > 0) AS claimed, count(*) FILTER (is_used) AS used,
  count(*) FILTER (NOT is_used AND expired_at <= TIMESTAMP '{as_of}') AS expired_unused,
  CAST(count(*) FILTER (is_used) AS DOUBLE) / count(*) AS use_rate
FROM v GROUP BY ALL
