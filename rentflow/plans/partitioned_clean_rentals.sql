-- Rows of clean rentals per rental date, repeated rows counted each time.
SELECT rental_date, COUNT(*) AS row_count
FROM clean_rentals
GROUP BY rental_date
