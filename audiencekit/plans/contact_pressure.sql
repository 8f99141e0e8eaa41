-- Each customer's emails over all campaigns and their busiest seven days.
WITH emails AS (
  SELECT user_id, job_id, min(created_at) AS sent_at, arg_min(feature, (created_at, feature)) AS feature
  FROM delivery_logs WHERE user_id IS NOT NULL AND lower(trim(status)) IN ('queued', 'sending', 'sent')
  GROUP BY user_id, job_id
), windows AS (
  SELECT a.user_id, a.sent_at, count(*) AS n
  FROM (SELECT DISTINCT user_id, sent_at FROM emails) a
  JOIN emails b ON b.user_id = a.user_id AND b.sent_at >= a.sent_at AND b.sent_at < a.sent_at + INTERVAL 7 DAY
  GROUP BY a.user_id, a.sent_at
), peaks AS (
  SELECT user_id, n AS peak, sent_at AS peak_from FROM windows
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, sent_at) = 1
)
SELECT p.user_id, (SELECT count(*) FROM emails e WHERE e.user_id = p.user_id) AS emails, p.peak, p.peak_from,
  (SELECT list_sort(list(DISTINCT e.feature)) FROM emails e
   WHERE e.user_id = p.user_id AND e.sent_at >= p.peak_from AND e.sent_at < p.peak_from + INTERVAL 7 DAY) AS peak_features
FROM peaks p
