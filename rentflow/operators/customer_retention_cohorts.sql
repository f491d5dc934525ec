WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM clean_rentals),
first AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_users
FROM active a JOIN first f USING (user_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, 3
