-- Item scope of each contactable customer's anniversary lists: wishlist, personal picks, most viewed, first seen first.
WITH {views}, wish AS (
  SELECT w.user_id,
    row_number() OVER (PARTITION BY w.user_id ORDER BY c.view_count DESC NULLS LAST, w.created_at DESC, w.item_id, w.wishlist_id) AS pos,
    w.item_id
  FROM wishlists w JOIN profiled c ON c.item_id = w.item_id AND c.is_open_unsold
  QUALIFY pos <= 3
), rows_ AS (
  SELECT user_id, 1 AS list_no, pos, item_id FROM wish
  UNION ALL SELECT user_id, 2, pos, item_id FROM picks
  UNION ALL SELECT u.user_id, 3, m.pos, m.item_id FROM contactable u CROSS JOIN most_viewed m
), first_seen AS (
  SELECT user_id, item_id, min(list_no * 100000 + pos) AS first_at FROM rows_
  WHERE item_id IS NOT NULL AND item_id <> 0 GROUP BY user_id, item_id
)
SELECT user_id, list(item_id ORDER BY first_at) AS item_ids FROM first_seen GROUP BY user_id
