WITH c AS (SELECT count(*) AS n, sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents FROM clean_rentals),
j AS (
  SELECT 'location_metrics' AS table_name, count(*) AS n, sum(CAST(round(r.total_amount * 100) AS BIGINT)) AS cents
  FROM clean_rentals r JOIN clean_locations l ON r.pickup_location = l.location_id
  UNION ALL
  SELECT 'vehicle_metrics', count(*), sum(CAST(round(r.total_amount * 100) AS BIGINT))
  FROM clean_rentals r JOIN clean_vehicles v ON r.vehicle_id = v.vehicle_id
  UNION ALL
  SELECT 'user_metrics', count(*), sum(CAST(round(r.total_amount * 100) AS BIGINT))
  FROM clean_rentals r JOIN clean_users u ON r.user_id = u.user_id
  UNION ALL
  SELECT 'daily_metrics', n, cents FROM c
)
SELECT j.table_name, j.n AS joined_rows, CAST(coalesce(j.cents, 0) AS DOUBLE) / 100 AS joined_revenue,
       c.n AS clean_rows, CAST(coalesce(c.cents, 0) AS DOUBLE) / 100 AS clean_revenue
FROM j, c
