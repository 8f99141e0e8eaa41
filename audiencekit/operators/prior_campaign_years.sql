-- Distinct earlier years with an anniversary_voucher log row, per user reference.
SELECT rtrim(reference_id) AS reference_id, count(DISTINCT year(created_at))::BIGINT AS years
FROM delivery_logs
WHERE feature = 'anniversary_voucher' AND reference_type = 'user' AND reference_id IS NOT NULL
  AND created_at < make_timestamp(year(TIMESTAMP '{as_of}'), 1, 1, 0, 0, 0)
GROUP BY rtrim(reference_id)
