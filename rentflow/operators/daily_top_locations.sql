SELECT rental_date, CAST(rk AS INTEGER) AS rank, location_id, CAST(cents AS DOUBLE) / 100 AS revenue, rentals
FROM (
  SELECT *, row_number() OVER (PARTITION BY rental_date ORDER BY cents DESC, location_id) AS rk
  FROM (SELECT rental_date, location_id, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents, count(*) AS rentals
        FROM rentals_with_pickup_location GROUP BY rental_date, location_id) m
) t WHERE rk <= 5
