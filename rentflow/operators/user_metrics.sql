-- Customer KPIs; null names group like any value.
SELECT r.user_id, u.first_name, u.last_name, u.email,
       count(*) AS total_transactions,
       CAST(sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_spending,
       round(max(r.total_amount), 2) AS max_spending,
       round(min(r.total_amount), 2) AS min_spending,
       CAST(sum((r.rental_duration_seconds + 18) // 36) AS DOUBLE) / 100 AS total_rental_hours
FROM clean_rentals r JOIN clean_users u ON r.user_id = u.user_id
GROUP BY r.user_id, u.first_name, u.last_name, u.email
