-- Contactable customers without a live discounted_wishlist email in the last 7 days.
SELECT u.user_id FROM app_users u
WHERE u.email IS NOT NULL AND trim(u.email) <> ''
  AND NOT EXISTS (
    SELECT 1 FROM delivery_logs d
    WHERE d.user_id = u.user_id AND d.feature = 'discounted_wishlist'
      AND lower(d.status) IN ('queued', 'sending', 'sent')
      AND d.created_at >= TIMESTAMP '{as_of}' - INTERVAL 7 DAY)
