SELECT 'users' AS table_name, user_id AS id_value, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM users WHERE user_id IS NOT NULL GROUP BY ALL) g GROUP BY user_id HAVING sum(n) >= 2
UNION ALL
SELECT 'vehicles', vehicle_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM vehicles WHERE vehicle_id IS NOT NULL GROUP BY ALL) g GROUP BY vehicle_id HAVING sum(n) >= 2
UNION ALL
SELECT 'locations', location_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM locations WHERE location_id IS NOT NULL GROUP BY ALL) g GROUP BY location_id HAVING sum(n) >= 2
UNION ALL
SELECT 'rental_transactions', rental_id, sum(n), count(*)
FROM (SELECT *, count(*) AS n FROM rental_transactions WHERE rental_id IS NOT NULL GROUP BY ALL) g GROUP BY rental_id HAVING sum(n) >= 2
