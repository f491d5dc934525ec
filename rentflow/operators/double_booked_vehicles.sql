WITH t AS (SELECT DISTINCT rental_id, vehicle_id, rental_start_time AS s, rental_end_time AS e FROM clean_rentals)
SELECT a.vehicle_id, a.rental_id AS rental_id_a, a.s AS start_a, a.e AS end_a,
       b.rental_id AS rental_id_b, b.s AS start_b, b.e AS end_b,
       CAST(epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s)) AS BIGINT) AS overlap_seconds
FROM t a JOIN t b ON a.vehicle_id = b.vehicle_id AND a.rental_id < b.rental_id AND a.s < b.e AND b.s < a.e
