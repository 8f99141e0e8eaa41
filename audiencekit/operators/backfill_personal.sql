-- Six-item anniversary grid for contactable customers: wishlist, then personal picks, then most viewed.
WITH {views}, wish AS (
  SELECT w.user_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY c.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id) AS pos,
    w.item_id
  FROM wishlists w JOIN profiled c ON c.item_id = w.item_id AND c.is_open_unsold
  QUALIFY pos <= 3
), src AS (
  SELECT user_id, 1 AS prio, pos, item_id FROM wish
  UNION ALL SELECT user_id, 2, pos, item_id FROM picks
  UNION ALL SELECT u.user_id, 3, m.pos, m.item_id FROM contactable u CROSS JOIN most_viewed m
), kept AS (
  SELECT s.* FROM src s LEFT JOIN catalog_items ci ON ci.item_id = s.item_id
  WHERE s.prio = 1 OR coalesce(lower(trim(ci.status)), '') NOT IN ('sold_out', 'soldout')
), best AS (
  SELECT k.user_id, k.item_id, min(k.prio * 1000 + k.pos) AS k FROM kept k
  JOIN contactable u ON u.user_id = k.user_id GROUP BY k.user_id, k.item_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY k)::INTEGER AS pos, item_id FROM best QUALIFY pos <= 6
