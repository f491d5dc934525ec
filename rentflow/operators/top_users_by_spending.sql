SELECT CAST(row_number() OVER (ORDER BY cents DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(cents AS DOUBLE) / 100 AS total_spending, rentals
FROM (SELECT user_id, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents, count(*) AS rentals
      FROM clean_rentals GROUP BY user_id) u
QUALIFY rank <= 100
