SELECT CAST(isodow(rental_start_time) AS INTEGER) AS weekday, CAST(hour(rental_start_time) AS INTEGER) AS hour,
       count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST((2 * sum((rental_duration_seconds + 18) // 36) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_hours
FROM clean_rentals GROUP BY 1, 2
