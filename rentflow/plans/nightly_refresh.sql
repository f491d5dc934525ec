-- Rows written by the nightly run: the fleet job's tables and the customer job's tables.
SELECT * FROM refresh_fleet
UNION ALL
SELECT * FROM refresh_customers
