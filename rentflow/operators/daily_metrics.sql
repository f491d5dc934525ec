-- Daily KPIs in integer cents: exact sums and half-up means.
SELECT rental_date,
       count(*) AS total_transactions,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST((2 * sum(CAST(round(total_amount * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS average_transaction,
       round(max(total_amount), 2) AS max_transaction,
       round(min(total_amount), 2) AS min_transaction
FROM clean_rentals
GROUP BY rental_date
