SELECT vehicle_id, count(*) AS clean_rows, count(*) FILTER (WHERE active = 1) AS active_rows
FROM clean_vehicles
WHERE vehicle_id NOT IN (SELECT vehicle_id FROM clean_rentals)
GROUP BY vehicle_id
