-- Contactable customers flagged when a birthday_voucher log row names them this year.
SELECT u.user_id, EXISTS (
  SELECT 1 FROM delivery_logs d
  WHERE d.feature = 'birthday_voucher' AND d.reference_type = 'user'
    AND rtrim(d.reference_id) = CAST(u.user_id AS VARCHAR)
    AND year(d.created_at) = year(TIMESTAMP '{as_of}')) AS flagged
FROM app_users u
WHERE u.email IS NOT NULL AND trim(u.email) <> ''
