-- Contactable customers who wishlisted an item whose discount starts today, with no discount email in 7 days.
WITH {views}
SELECT u.user_id FROM contactable u
WHERE EXISTS (SELECT 1 FROM wishlists w JOIN discount_rows d ON d.item_id = w.item_id AND d.is_sendable AND d.is_today
              WHERE w.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM delivery_logs l WHERE l.user_id = u.user_id AND l.feature = 'discounted_wishlist'
                  AND lower(l.status) IN ('queued', 'sending', 'sent') AND l.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
