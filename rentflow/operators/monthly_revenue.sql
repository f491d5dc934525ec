SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       CAST((2 * sum(CAST(round(total_amount * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS average_transaction,
       count(DISTINCT user_id) AS distinct_users
FROM clean_rentals GROUP BY 1
