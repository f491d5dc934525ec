-- Union length per vehicle, brute force: every second-resolution boundary segment
-- between consecutive distinct instants counts when some interval covers it.
WITH s AS (SELECT DISTINCT vehicle_id, rental_start_time AS s, rental_end_time AS e FROM clean_rentals),
pts AS (SELECT vehicle_id, s AS t FROM s UNION SELECT vehicle_id, e FROM s),
seg AS (SELECT vehicle_id, t AS a, lead(t) OVER (PARTITION BY vehicle_id ORDER BY t) AS b FROM pts),
cov AS (
  SELECT seg.vehicle_id, seg.a, seg.b FROM seg
  WHERE seg.b IS NOT NULL AND EXISTS (SELECT 1 FROM s WHERE s.vehicle_id = seg.vehicle_id AND s.s <= seg.a AND seg.b <= s.e)
),
r AS (SELECT vehicle_id, sum(epoch(b) - epoch(a)) AS rented FROM cov GROUP BY 1),
c AS (SELECT vehicle_id, count(*) AS n FROM clean_rentals GROUP BY 1),
p AS (SELECT epoch(max(rental_end_time)) - epoch(min(rental_start_time)) AS period FROM clean_rentals)
SELECT c.vehicle_id, c.n AS rentals, CAST(coalesce(r.rented, 0) AS BIGINT) AS rented_seconds,
       CAST(p.period AS BIGINT) AS period_seconds, coalesce(r.rented, 0) / p.period AS utilization
FROM c LEFT JOIN r USING (vehicle_id), p
