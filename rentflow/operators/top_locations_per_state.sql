SELECT state, CAST(rk AS INTEGER) AS rank, location_id, location_name, CAST(cents AS DOUBLE) / 100 AS total_revenue, total_transactions
FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY cents DESC, location_id, location_name) AS rk
  FROM (SELECT location_id, location_name, city, state, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents,
               count(*) AS total_transactions
        FROM rentals_with_pickup_location GROUP BY location_id, location_name, city, state) m
) t WHERE rk <= 3
