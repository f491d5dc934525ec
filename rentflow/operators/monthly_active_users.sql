SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month, count(DISTINCT user_id) AS active_users, count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM clean_rentals GROUP BY 1
