SELECT pickup_location, dropoff_location, count(*) AS trips,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST((2 * sum((rental_duration_seconds + 18) // 36) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_hours
FROM clean_rentals
WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND pickup_location <> dropoff_location
GROUP BY 1, 2
