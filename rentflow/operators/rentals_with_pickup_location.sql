SELECT r.*, l.location_id, l.location_name, l.city, l.state
FROM clean_rentals r JOIN clean_locations l ON r.pickup_location = l.location_id
