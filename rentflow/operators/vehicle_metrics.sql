-- Vehicle-class KPIs; hours are averaged from per-row rounded hundredths.
SELECT v.vehicle_type, v.brand,
       CAST(sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       count(*) AS total_rentals,
       CAST((2 * sum((r.rental_duration_seconds + 18) // 36) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_rental_duration
FROM clean_rentals r JOIN clean_vehicles v ON r.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_type, v.brand
