-- For every contactable customer: the five most recently readied wishlisted items.
WITH {views}, conv AS (
  SELECT item_id, max(created_at) AS conv_at FROM stock_logs
  WHERE lower(description) IN ('convert po by excel', 'convert po manual', 'reconvert po to ready')
  GROUP BY item_id
), items AS (
  SELECT DISTINCT w.user_id, w.item_id,
    coalesce(cv.conv_at, f.restocked_at, f.updated_at, f.created_at, TIMESTAMP '{as_of}') AS ready_at
  FROM wishlists w JOIN contactable u ON u.user_id = w.user_id
  JOIN flags f ON f.item_id = w.item_id AND f.is_base AND f.st = 'ready'
  LEFT JOIN conv cv ON cv.item_id = w.item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ready_at DESC, item_id)::INTEGER AS pos, item_id, ready_at
FROM items QUALIFY pos <= 5
