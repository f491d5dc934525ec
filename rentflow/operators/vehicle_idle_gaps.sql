WITH t AS (SELECT DISTINCT rental_id, vehicle_id, rental_start_time, rental_end_time FROM clean_rentals),
o AS (
  SELECT *, lag(rental_id) OVER w AS previous_rental_id, lag(rental_end_time) OVER w AS previous_end_time,
         row_number() OVER w AS rn
  FROM t WINDOW w AS (PARTITION BY vehicle_id ORDER BY rental_start_time, rental_end_time, rental_id)
)
SELECT vehicle_id, rental_id, rental_start_time, rental_end_time, previous_rental_id, previous_end_time,
       CAST(epoch(rental_start_time) - epoch(previous_end_time) AS BIGINT) AS idle_seconds
FROM o WHERE rn > 1
