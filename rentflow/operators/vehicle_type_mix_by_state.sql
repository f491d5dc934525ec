SELECT state, vehicle_type, count(*) AS rentals,
       CAST(sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM clean_rentals r
JOIN clean_locations l ON r.pickup_location = l.location_id
JOIN clean_vehicles v ON r.vehicle_id = v.vehicle_id
GROUP BY state, vehicle_type
