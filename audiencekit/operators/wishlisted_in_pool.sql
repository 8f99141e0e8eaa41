-- Distinct wishlisted (customer, item) pairs whose item is in the discount fill pool.
WITH {views}
SELECT DISTINCT w.user_id, w.item_id FROM wishlists w
JOIN discount_rows d ON d.item_id = w.item_id AND d.is_sendable AND d.series_id IS NOT NULL
