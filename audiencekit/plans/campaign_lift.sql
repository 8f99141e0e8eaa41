-- Orders after an email against those of customers in the same band without an email, day by day.
WITH live AS (
  SELECT DISTINCT feature, user_id, CAST(created_at AS DATE) AS day
  FROM delivery_logs WHERE user_id IS NOT NULL AND lower(trim(status)) IN ('queued', 'sending', 'sent')
), bought AS (
  SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM shop_orders
  WHERE lower(trim(status)) IS NULL OR lower(trim(status)) NOT IN ('cancelled', 'canceled')
), days AS (
  SELECT DISTINCT day FROM live JOIN app_users USING (user_id) WHERE day + 7 < CAST(TIMESTAMP '{as_of}' AS DATE)
), each AS (
  SELECT d.day, u.user_id, CAST(u.created_at AS DATE) < d.day AS has_joined,
    d.day - (SELECT max(b.day) FROM bought b WHERE b.user_id = u.user_id AND b.day < d.day) AS age,
    EXISTS (SELECT 1 FROM bought b WHERE b.user_id = u.user_id AND b.day BETWEEN d.day + 1 AND d.day + 7) AS has_ordered,
    EXISTS (SELECT 1 FROM live l WHERE l.user_id = u.user_id AND l.day BETWEEN d.day AND d.day + 7) AS is_mailed
  FROM days d CROSS JOIN app_users u
), banded AS (
  SELECT *, CASE WHEN age IS NULL THEN 4 WHEN age <= 30 THEN 0 WHEN age <= 90 THEN 1 WHEN age <= 365 THEN 2 ELSE 3 END AS band FROM each
), groups AS (
  SELECT day, band, avg(CASE WHEN has_ordered THEN 1.0 ELSE 0.0 END) AS share
  FROM banded WHERE has_joined AND NOT is_mailed GROUP BY day, band
)
SELECT l.feature, count(*) AS emails, count(*) FILTER (b.has_ordered) AS ordered, sum(g.share)::DOUBLE AS expected,
  (count(*) FILTER (b.has_ordered) - sum(g.share)::DOUBLE) / count(*) AS lift
FROM live l JOIN banded b USING (day, user_id) JOIN groups g USING (day, band)
GROUP BY l.feature
