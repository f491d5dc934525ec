SELECT rental_id, count(*) AS versions, sum(n) AS copies, min(total_amount) AS min_amount, max(total_amount) AS max_amount
FROM (SELECT *, count(*) AS n FROM clean_rentals GROUP BY ALL) d
GROUP BY rental_id HAVING count(*) >= 2
