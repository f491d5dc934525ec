-- Clean users in plain SQL: required fields on raw text, ISO dates, U+0020 trims.
SELECT user_id,
       lower(trim(first_name, ' ')) AS first_name,
       lower(trim(last_name, ' ')) AS last_name,
       trim(email, ' ') AS email,
       trim(phone_number, ' ') AS phone_number,
       trim(driver_license_number, ' ') AS driver_license_number,
       CASE WHEN regexp_full_match(driver_license_expiry, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(driver_license_expiry, '%Y-%m-%d') AS DATE) END AS driver_license_expiry,
       CASE WHEN regexp_full_match(creation_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(creation_date, '%Y-%m-%d') AS DATE) END AS creation_date,
       is_active
FROM users
WHERE user_id IS NOT NULL AND email IS NOT NULL AND phone_number IS NOT NULL
  AND creation_date IS NOT NULL AND is_active IS NOT NULL
