-- Twelve-item win-back grid for contactable customers: wishlist first, then trending ready items.
WITH {views}, wish AS (
  SELECT w.user_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY c.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id) AS pos,
    w.item_id
  FROM wishlists w JOIN catalog c ON c.item_id = w.item_id AND c.is_open
  QUALIFY pos <= 12
), trend AS (
  SELECT row_number() OVER (ORDER BY coalesce(s.score, 0) DESC, c.updated_at DESC NULLS LAST, c.item_id) AS pos, c.item_id, c.st
  FROM profiled c LEFT JOIN scores s ON s.item_id = c.item_id
  WHERE c.is_public_ready QUALIFY pos <= 15
), src AS (
  SELECT user_id, 1 AS prio, pos, item_id FROM wish
  UNION ALL SELECT u.user_id, 2, t.pos, t.item_id FROM contactable u CROSS JOIN trend t WHERE t.st = 'ready'
), best AS (
  SELECT s.user_id, s.item_id, min(s.prio * 1000 + s.pos) AS k FROM src s
  JOIN contactable u ON u.user_id = s.user_id GROUP BY s.user_id, s.item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY k)::INTEGER AS pos, item_id, k < 2000 AS is_wishlisted
FROM best QUALIFY pos <= 12
