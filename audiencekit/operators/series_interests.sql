-- Series of the customer's wishlisted items that carry a live named discount.
WITH {views}
SELECT DISTINCT w.user_id, d.series_id FROM wishlists w
JOIN discount_rows d ON d.item_id = w.item_id AND d.is_named AND d.series_id IS NOT NULL
