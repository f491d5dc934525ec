WITH cells AS (
    SELECT 'users' AS table_name, column_name, value FROM users UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'vehicles' AS table_name, column_name, value FROM vehicles UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'locations' AS table_name, column_name, value FROM locations UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'rental_transactions' AS table_name, column_name, value FROM rental_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
), frequent AS (
    SELECT table_name, column_name, value, COUNT(*) AS top_count,
           ROW_NUMBER() OVER (PARTITION BY table_name, column_name ORDER BY COUNT(*) DESC, value) AS place
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY table_name, column_name, value
)
SELECT c.table_name, c.column_name, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE c.value IS NULL) AS nulls,
       COUNT(*) FILTER (WHERE trim(c.value, ' ') = '') AS blanks,
       COUNT(*) FILTER (WHERE trim(c.value, ' ') <> '' AND trim(c.value, ' ') <> c.value) AS padded,
       COUNT(DISTINCT c.value) AS distinct_values,
       MIN(length(c.value)) AS min_length, MAX(length(c.value)) AS max_length,
       ANY_VALUE(f.value) AS top_value, COALESCE(ANY_VALUE(f.top_count), 0) AS top_count
FROM cells c
LEFT JOIN frequent f ON f.table_name = c.table_name AND f.column_name = c.column_name AND f.place = 1
GROUP BY c.table_name, c.column_name
