-- Clean locations in plain SQL: all fields present, coordinates in range, 5-character ZIP.
SELECT location_id,
       trim(location_name, ' ') AS location_name,
       trim(address, ' ') AS address,
       trim(city, ' ') AS city,
       upper(trim(state, ' ')) AS state,
       trim(zip_code, ' ') AS zip_code,
       TRY_CAST(trim(latitude, E' \t\n\r\f') AS DOUBLE) AS latitude,
       TRY_CAST(trim(longitude, E' \t\n\r\f') AS DOUBLE) AS longitude
FROM locations
WHERE location_id IS NOT NULL AND location_name IS NOT NULL AND address IS NOT NULL
  AND city IS NOT NULL AND state IS NOT NULL AND zip_code IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND regexp_full_match(latitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
  AND regexp_full_match(longitude, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
  AND TRY_CAST(trim(latitude, E' \t\n\r\f') AS DOUBLE) BETWEEN -90 AND 90
  AND TRY_CAST(trim(longitude, E' \t\n\r\f') AS DOUBLE) BETWEEN -180 AND 180
  AND length(trim(zip_code, ' ')) = 5
