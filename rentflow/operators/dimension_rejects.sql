-- Every raw user, vehicle and location row that cleaning drops, with the first rule it breaks.
SELECT 'users' AS table_name, user_id AS record_id, 'missing_field' AS reason
FROM users
WHERE user_id IS NULL OR email IS NULL OR phone_number IS NULL OR creation_date IS NULL OR is_active IS NULL
UNION ALL
SELECT 'vehicles', vehicle_id, reason
FROM (
    SELECT vehicle_id,
           CASE
               WHEN vehicle_license_number IS NULL OR expiration_date IS NULL OR vehicle_id IS NULL
                    OR brand IS NULL OR vehicle_type IS NULL THEN 'missing_field'
               WHEN NOT coalesce(regexp_full_match(active, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                                 AND TRY_CAST(trim(active, E' \t\n\r\f') AS DOUBLE) IN (0, 1), false)
                    THEN 'bad_flag'
           END AS reason
    FROM vehicles
) v
WHERE reason IS NOT NULL
UNION ALL
SELECT 'locations', location_id, reason
FROM (
    SELECT location_id,
           CASE
               WHEN location_id IS NULL OR location_name IS NULL OR address IS NULL OR city IS NULL
                    OR state IS NULL OR zip_code IS NULL OR latitude IS NULL OR longitude IS NULL
                    THEN 'missing_field'
               WHEN NOT coalesce(
                        regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                        AND regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                        AND TRY_CAST(trim(latitude, E' \t\n\r\f') AS DOUBLE) BETWEEN -90 AND 90
                        AND TRY_CAST(trim(longitude, E' \t\n\r\f') AS DOUBLE) BETWEEN -180 AND 180, false)
                    THEN 'bad_coordinates'
               WHEN length(trim(zip_code, ' ')) <> 5 THEN 'bad_zip'
           END AS reason
    FROM locations
) l
WHERE reason IS NOT NULL
