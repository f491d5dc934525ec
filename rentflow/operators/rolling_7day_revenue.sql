SELECT d.rental_date,
       CAST(sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue_7d,
       count(*) AS rentals_7d
FROM (SELECT DISTINCT rental_date FROM clean_rentals) d
JOIN clean_rentals r ON r.rental_date BETWEEN d.rental_date - INTERVAL 6 DAY AND d.rental_date
GROUP BY d.rental_date
