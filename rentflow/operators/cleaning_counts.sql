SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS raw_rows, (SELECT count(*) FROM clean_users) AS clean_rows,
       (SELECT count(*) FROM users) - (SELECT count(*) FROM clean_users) AS dropped_rows
UNION ALL SELECT 'vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM clean_vehicles),
       (SELECT count(*) FROM vehicles) - (SELECT count(*) FROM clean_vehicles)
UNION ALL SELECT 'locations', (SELECT count(*) FROM locations), (SELECT count(*) FROM clean_locations),
       (SELECT count(*) FROM locations) - (SELECT count(*) FROM clean_locations)
UNION ALL SELECT 'rental_transactions', (SELECT count(*) FROM rental_transactions), (SELECT count(*) FROM clean_rentals),
       (SELECT count(*) FROM rental_transactions) - (SELECT count(*) FROM clean_rentals)
