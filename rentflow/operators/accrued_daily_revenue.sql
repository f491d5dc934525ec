-- Each clean rental, cut at every midnight it spans.
SELECT day, COUNT(*) AS open_rentals, CAST(SUM(seconds) AS BIGINT) AS rented_seconds,
       SUM(total_amount * seconds / rental_duration_seconds) AS accrued_revenue
FROM (
    SELECT total_amount, rental_duration_seconds, CAST(midnight AS DATE) AS day,
           date_diff('second', greatest(rental_start_time, midnight), least(rental_end_time, midnight + INTERVAL 1 DAY)) AS seconds
    FROM (
        SELECT *, unnest(generate_series(date_trunc('day', rental_start_time), rental_end_time - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS midnight
        FROM clean_rentals
    )
)
GROUP BY day
