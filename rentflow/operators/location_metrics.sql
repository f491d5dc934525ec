-- Location KPIs over the inner join on exact text ids.
SELECT l.location_id, l.location_name, l.city, l.state,
       CAST(sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       count(*) AS total_transactions,
       CAST((2 * sum(CAST(round(r.total_amount * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS average_transaction,
       round(max(r.total_amount), 2) AS max_transaction,
       round(min(r.total_amount), 2) AS min_transaction,
       count(DISTINCT r.vehicle_id) AS unique_vehicles
FROM clean_rentals r JOIN clean_locations l ON r.pickup_location = l.location_id
GROUP BY l.location_id, l.location_name, l.city, l.state
