SELECT user_id, count(*) AS profile_rows, min(creation_date) AS first_created
FROM clean_users
WHERE user_id NOT IN (SELECT user_id FROM clean_rentals)
GROUP BY user_id
