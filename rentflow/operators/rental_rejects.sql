-- Each dropped raw rental with the first rule it breaks.
SELECT rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
       pickup_location, dropoff_location, total_amount, reason
FROM (
  SELECT *,
    CASE
      WHEN rental_id IS NULL OR user_id IS NULL OR vehicle_id IS NULL OR rental_start_time IS NULL
           OR rental_end_time IS NULL OR total_amount IS NULL THEN 'missing_field'
      WHEN NOT regexp_full_match(total_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
           OR NOT isfinite(TRY_CAST(trim(total_amount, E' \t\n\r\f') AS DOUBLE)) THEN 'bad_amount'
      WHEN TRY_CAST(trim(total_amount, E' \t\n\r\f') AS DOUBLE) < 0 THEN 'negative_amount'
      WHEN NOT regexp_full_match(rental_start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR NOT regexp_full_match(rental_end_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') IS NULL
           OR try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
      WHEN NOT try_strptime(rental_start_time, '%Y-%m-%d %H:%M:%S') < try_strptime(rental_end_time, '%Y-%m-%d %H:%M:%S')
           THEN 'not_after_start'
    END AS reason
  FROM rental_transactions
) t
WHERE reason IS NOT NULL
