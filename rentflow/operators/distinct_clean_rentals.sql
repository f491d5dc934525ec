SELECT DISTINCT * FROM clean_rentals
