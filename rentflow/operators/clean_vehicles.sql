-- Clean vehicles in plain SQL: required fields, numeric 0/1 flag, exact date patterns.
SELECT CAST(TRY_CAST(trim(active, E' \t\n\r\f') AS DOUBLE) AS INTEGER) AS active,
       vehicle_license_number,
       trim(registration_name, ' ') AS registration_name,
       trim(license_type, ' ') AS license_type,
       CASE WHEN regexp_full_match(expiration_date, '\d{2}-\d{2}-\d{4}')
            THEN CAST(try_strptime(expiration_date, '%d-%m-%Y') AS DATE) END AS expiration_date,
       trim(permit_license_number, ' ') AS permit_license_number,
       CASE WHEN regexp_full_match(certification_date, '\d{4}-\d{2}-\d{2}')
            THEN CAST(try_strptime(certification_date, '%Y-%m-%d') AS DATE) END AS certification_date,
       vehicle_year, base_telephone_number,
       trim(base_address, ' ') AS base_address,
       vehicle_id,
       CASE WHEN regexp_full_match(last_update_timestamp, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(last_update_timestamp, '%d-%m-%Y %H:%M:%S') END AS last_update_timestamp,
       trim(brand, ' ') AS brand,
       trim(vehicle_type, ' ') AS vehicle_type
FROM vehicles
WHERE vehicle_license_number IS NOT NULL AND expiration_date IS NOT NULL AND vehicle_id IS NOT NULL
  AND brand IS NOT NULL AND vehicle_type IS NOT NULL
  AND regexp_full_match(active, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
  AND TRY_CAST(trim(active, E' \t\n\r\f') AS DOUBLE) IN (0, 1)
