SELECT state, COUNT(DISTINCT location_id) AS locations, CAST(SUM(total_transactions) AS BIGINT) AS rentals,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM location_metrics
GROUP BY state
