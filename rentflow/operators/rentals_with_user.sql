SELECT r.*, u.first_name, u.last_name, u.email
FROM clean_rentals r JOIN clean_users u ON r.user_id = u.user_id
