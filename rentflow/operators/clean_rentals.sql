-- Clean rentals computed in plain SQL: strict number and time patterns,
-- required fields checked on raw text, durations in integer arithmetic.
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
       pickup_location, dropoff_location, total_amount,
       rental_duration_seconds,
       CAST((rental_duration_seconds + 18) // 36 AS DOUBLE) / 100 AS rental_duration_hours,
       CAST(rental_start_time AS DATE) AS rental_date
FROM (
  SELECT rental_id, user_id, vehicle_id,
         try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') AS rental_start_time,
         try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S') AS rental_end_time,
         pickup_location, dropoff_location,
         TRY_CAST(trim(total_amount, E' \t\n\r\f') AS DOUBLE) AS total_amount,
         CAST(epoch(try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S'))
            - epoch(try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS rental_duration_seconds,
         regexp_full_match(rental_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AS start_ok,
         regexp_full_match(rental_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AS end_ok,
         regexp_full_match(total_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') AS amount_ok
  FROM rental_transactions
  WHERE rental_id IS NOT NULL AND user_id IS NOT NULL AND vehicle_id IS NOT NULL
    AND rental_start_time IS NOT NULL AND rental_end_time IS NOT NULL AND total_amount IS NOT NULL
) r
WHERE amount_ok AND start_ok AND end_ok
  AND total_amount >= 0 AND isfinite(total_amount)
  AND rental_start_time < rental_end_time
