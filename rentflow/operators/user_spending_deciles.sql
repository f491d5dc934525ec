SELECT user_id, CAST(cents AS DOUBLE) / 100 AS total_spending,
       CAST(ntile(10) OVER (ORDER BY cents, user_id) AS INTEGER) AS decile
FROM (SELECT user_id, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents FROM clean_rentals GROUP BY user_id) u
