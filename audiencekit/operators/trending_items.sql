-- The 15 public ready items with the highest 14-day popularity score.
WITH {views}
SELECT row_number() OVER (ORDER BY coalesce(s.score, 0) DESC, c.updated_at DESC NULLS LAST, c.item_id)::INTEGER AS pos,
  c.item_id, coalesce(s.score, 0)::BIGINT AS score
FROM profiled c LEFT JOIN scores s ON s.item_id = c.item_id
WHERE c.is_public_ready
QUALIFY pos <= 15
