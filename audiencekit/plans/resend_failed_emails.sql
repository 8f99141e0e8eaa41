-- Failed jobs of the last week that should be sent again.
WITH l AS (SELECT *, lower(trim(status)) AS st FROM delivery_logs),
last AS (
  SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY attempt DESC, created_at DESC, id DESC) = 1
), due AS (
  SELECT a.*, u.email AS address FROM last a JOIN app_users u ON u.user_id = a.user_id AND trim(u.email) <> ''
  WHERE a.st IN ('failed', 'dead_letter')
    AND a.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY AND a.created_at < TIMESTAMP '{as_of}'
    AND NOT EXISTS (SELECT 1 FROM l WHERE l.job_id = a.job_id AND l.st IN ('queued', 'sending', 'sent'))
    AND NOT EXISTS (SELECT 1 FROM l WHERE l.user_id = a.user_id AND l.feature = a.feature AND l.created_at >= a.created_at
                    AND l.st IN ('queued', 'sending', 'sent'))
)
SELECT job_id, attempt + 1 AS attempt, user_id, feature, address AS to_email, failure_reason FROM due
QUALIFY row_number() OVER (PARTITION BY user_id, feature ORDER BY created_at DESC, id DESC) = 1
