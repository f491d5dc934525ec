WITH t AS (SELECT DISTINCT pickup_location, rental_id, rental_start_time AS s, rental_end_time AS e
           FROM clean_rentals WHERE pickup_location IS NOT NULL),
c AS (
  SELECT a.pickup_location, a.s AS t_at, count(*) AS open
  FROM (SELECT DISTINCT pickup_location, s FROM t) a
  JOIN t b ON a.pickup_location = b.pickup_location AND b.s <= a.s AND a.s < b.e
  GROUP BY 1, 2
)
SELECT pickup_location, open AS peak_rentals, min(t_at) AS peak_at
FROM (SELECT *, max(open) OVER (PARTITION BY pickup_location) AS mx FROM c) m
WHERE open = mx GROUP BY 1, 2
