SELECT r.rental_id, r.vehicle_id, r.rental_start_time, r.total_amount, v.vehicle_type, v.brand
FROM clean_rentals r JOIN clean_vehicles v ON r.vehicle_id = v.vehicle_id
WHERE v.active = 0
