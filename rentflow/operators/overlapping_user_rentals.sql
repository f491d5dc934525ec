WITH t AS (SELECT DISTINCT user_id, rental_id, rental_start_time AS s, rental_end_time AS e FROM clean_rentals)
SELECT a.user_id, a.rental_id, a.s AS rental_start_time, a.e AS rental_end_time, count(*) AS overlapping
FROM t a JOIN t b ON a.user_id = b.user_id AND a.rental_id <> b.rental_id AND a.s < b.e AND b.s < a.e
GROUP BY a.user_id, a.rental_id, a.s, a.e
