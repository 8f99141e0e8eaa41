-- Contactable customers on their signup anniversary with paid spend over 300,000 and a paid order in the last year.
WITH {views}, spend AS (
  SELECT user_id, sum(total_price + remaining) AS spend, max(created_at) AS last_paid FROM paid_orders GROUP BY user_id
), cand AS (
  SELECT user_id, created_at,
    CAST(year(TIMESTAMP '{as_of}') - year(created_at)
      - CASE WHEN strftime(TIMESTAMP '{as_of}', '%m%d%H%M%S.%f') < strftime(created_at, '%m%d%H%M%S.%f') THEN 1 ELSE 0 END AS INTEGER) AS years
  FROM app_users
  WHERE email IS NOT NULL AND trim(email) <> ''
    AND month(created_at) = month(TIMESTAMP '{as_of}') AND day(created_at) = day(TIMESTAMP '{as_of}')
)
SELECT c.user_id, c.years, s.spend::BIGINT AS spend FROM cand c JOIN spend s ON s.user_id = c.user_id
WHERE c.years > 0 AND s.spend > 300000 AND s.last_paid >= TIMESTAMP '{as_of}' - INTERVAL 1 YEAR
