SELECT pickup_location, count(*) AS customers, count(*) FILTER (WHERE ids >= 2) AS repeat_customers,
       count(*) FILTER (WHERE ids >= 2) / count(*) AS repeat_share
FROM (SELECT pickup_location, user_id, count(DISTINCT rental_id) AS ids
      FROM clean_rentals WHERE pickup_location IS NOT NULL GROUP BY 1, 2) t
GROUP BY pickup_location
