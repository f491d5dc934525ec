SELECT location, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(arr) - sum(dep) AS net_flow
FROM (
  SELECT pickup_location AS location, rental_date AS day, 1 AS dep, 0 AS arr FROM clean_rentals WHERE pickup_location IS NOT NULL
  UNION ALL
  SELECT dropoff_location, CAST(rental_end_time AS DATE), 0, 1 FROM clean_rentals WHERE dropoff_location IS NOT NULL
) t GROUP BY 1, 2
