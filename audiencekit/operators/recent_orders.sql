-- Each customer's last three fulfilled orders, oldest first, with days since each.
WITH {views}, last3 AS (
  SELECT user_id, order_id, order_date,
    row_number() OVER (PARTITION BY user_id ORDER BY order_date DESC, order_id DESC) AS newest
  FROM history QUALIFY newest <= 3
)
SELECT user_id,
  row_number() OVER (PARTITION BY user_id ORDER BY newest DESC)::INTEGER AS pos, order_id,
  CAST(trunc(epoch(CAST(CAST(TIMESTAMP '{as_of}' AS DATE) AS TIMESTAMP) - order_date) / 86400) AS BIGINT) AS days_ago,
  newest = 1 AS is_headline
FROM last3
