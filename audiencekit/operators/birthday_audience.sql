-- Contactable customers whose birthday (month and day) is today.
SELECT user_id, name, email, birthdate FROM app_users
WHERE email IS NOT NULL AND trim(email) <> ''
  AND month(birthdate) = month(TIMESTAMP '{as_of}') AND day(birthdate) = day(TIMESTAMP '{as_of}')
