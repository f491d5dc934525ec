-- One row of overall extremes, null on no rentals.
SELECT round(max(total_amount), 2) AS overall_max_transaction,
       round(min(total_amount), 2) AS overall_min_transaction,
       'overall' AS metric_type
FROM clean_rentals
