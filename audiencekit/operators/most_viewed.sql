-- The shop's three most viewed open items.
WITH {views}
SELECT pos, item_id FROM most_viewed
