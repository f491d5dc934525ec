SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS level,
       state, city, count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       count(DISTINCT location_id) AS locations
FROM rentals_with_pickup_location
GROUP BY ROLLUP (state, city)
