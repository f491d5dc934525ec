-- Rows written by the customer job, per published table.
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM clean_users) AS row_count
UNION ALL SELECT 'daily_metrics', (SELECT COUNT(*) FROM daily_metrics)
UNION ALL SELECT 'overall_metrics', (SELECT COUNT(*) FROM overall_metrics)
UNION ALL SELECT 'user_metrics', (SELECT COUNT(*) FROM user_metrics)
