SELECT r.*, v.vehicle_type, v.brand
FROM clean_rentals r JOIN clean_vehicles v ON r.vehicle_id = v.vehicle_id
