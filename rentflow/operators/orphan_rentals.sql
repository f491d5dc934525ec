SELECT rental_id, user_id, vehicle_id, pickup_location, missing_user, missing_vehicle, missing_location
FROM (
  SELECT r.rental_id, r.user_id, r.vehicle_id, r.pickup_location,
         r.user_id NOT IN (SELECT user_id FROM clean_users) AS missing_user,
         r.vehicle_id NOT IN (SELECT vehicle_id FROM clean_vehicles) AS missing_vehicle,
         (r.pickup_location IS NULL OR r.pickup_location NOT IN (SELECT location_id FROM clean_locations)) AS missing_location
  FROM clean_rentals r
) t
WHERE missing_user OR missing_vehicle OR missing_location
