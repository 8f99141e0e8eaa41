-- Customers with an email that is present and not blank; email kept as stored.
SELECT user_id, email
FROM app_users
WHERE email IS NOT NULL AND trim(email) <> ''
