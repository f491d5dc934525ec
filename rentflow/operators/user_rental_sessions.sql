WITH d AS (SELECT DISTINCT user_id, rental_id, rental_start_time, rental_end_time, total_amount FROM clean_rentals),
m AS (
  SELECT *, max(rental_end_time) OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_end_time, rental_id, total_amount
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM d
),
f AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR epoch(rental_start_time) - epoch(reach) > 86400 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY rental_start_time, rental_end_time, rental_id, total_amount
                  ROWS UNBOUNDED PRECEDING) AS sid
  FROM m
)
SELECT user_id, min(rental_start_time) AS session_start, max(rental_end_time) AS session_end, count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM f GROUP BY user_id, sid
