-- One past order per customer that moves forward one order per earlier anniversary year.
WITH {views}, prior AS (
  SELECT rtrim(reference_id) AS ref, count(DISTINCT year(created_at)) AS p FROM delivery_logs
  WHERE feature = 'anniversary_voucher' AND reference_type = 'user' AND reference_id IS NOT NULL
    AND created_at < make_timestamp(year(TIMESTAMP '{as_of}'), 1, 1, 0, 0, 0)
  GROUP BY rtrim(reference_id)
), n AS (SELECT user_id, count(*) AS n FROM history GROUP BY user_id)
SELECT h.user_id, h.order_id,
  CAST(trunc(epoch(CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - h.order_date) / 86400) AS BIGINT) AS days_ago
FROM history h JOIN n ON n.user_id = h.user_id
LEFT JOIN prior ON prior.ref = CAST(h.user_id AS VARCHAR)
WHERE h.pos - 1 = least(coalesce(prior.p, 0), n.n - 1)
