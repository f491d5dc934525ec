SELECT vehicle_type, CAST(rk AS INTEGER) AS rank, vehicle_id, CAST(cents AS DOUBLE) / 100 AS revenue, rentals
FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_type ORDER BY cents DESC, vehicle_id) AS rk
  FROM (SELECT vehicle_type, vehicle_id, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents, count(*) AS rentals
        FROM rentals_with_vehicle GROUP BY vehicle_type, vehicle_id) m
) t WHERE rk <= 10
