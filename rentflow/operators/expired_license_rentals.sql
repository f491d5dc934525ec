SELECT r.rental_id, r.user_id, r.rental_start_time, r.total_amount, u.driver_license_expiry,
       CAST(r.rental_date - u.driver_license_expiry AS INTEGER) AS days_expired
FROM clean_rentals r JOIN clean_users u ON r.user_id = u.user_id
WHERE u.driver_license_expiry IS NOT NULL AND u.driver_license_expiry < r.rental_date
