WITH days AS (SELECT DISTINCT user_id, rental_date FROM clean_rentals),
first AS (SELECT user_id, min(rental_date) AS first_date FROM days GROUP BY 1)
SELECT rental_date, count(*) FILTER (WHERE rental_date = first_date) AS new_users,
       count(*) FILTER (WHERE rental_date > first_date) AS returning_users
FROM days JOIN first USING (user_id) GROUP BY rental_date
