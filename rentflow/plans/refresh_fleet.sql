-- Rows written by the fleet job, per published table.
SELECT 'vehicles' AS table_name, (SELECT COUNT(*) FROM clean_vehicles) AS row_count
UNION ALL SELECT 'locations', (SELECT COUNT(*) FROM clean_locations)
UNION ALL SELECT 'rentals', (SELECT COUNT(*) FROM clean_rentals)
UNION ALL SELECT 'location_metrics', (SELECT COUNT(*) FROM location_metrics)
UNION ALL SELECT 'vehicle_metrics', (SELECT COUNT(*) FROM vehicle_metrics)
