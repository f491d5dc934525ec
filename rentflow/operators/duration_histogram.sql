SELECT bucket, lower_seconds, count(*) AS rentals,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue
FROM (
  SELECT total_amount,
    CASE WHEN rental_duration_seconds >= 604800 THEN '7d_plus' WHEN rental_duration_seconds >= 259200 THEN '3d_to_7d'
         WHEN rental_duration_seconds >= 86400 THEN '1d_to_3d' WHEN rental_duration_seconds >= 14400 THEN '4h_to_1d'
         WHEN rental_duration_seconds >= 3600 THEN '1h_to_4h' ELSE 'under_1h' END AS bucket,
    CAST(CASE WHEN rental_duration_seconds >= 604800 THEN 604800 WHEN rental_duration_seconds >= 259200 THEN 259200
         WHEN rental_duration_seconds >= 86400 THEN 86400 WHEN rental_duration_seconds >= 14400 THEN 14400
         WHEN rental_duration_seconds >= 3600 THEN 3600 ELSE 0 END AS BIGINT) AS lower_seconds
  FROM clean_rentals
) t GROUP BY 1, 2
