-- Status and target of each archive request, by the first request of each
-- (run, source, destination) in requested_at, request_id order.
SELECT request_id, run_id,
       CASE WHEN status IN ('archived', 'repeat')
            THEN destination_prefix || 'run_id=' || run_id || '/' END AS target_prefix,
       status
FROM (
    SELECT request_id, run_id, destination_prefix,
           CASE
               WHEN source_prefix IS NULL OR destination_prefix IS NULL
                    OR source_prefix = '' OR destination_prefix = '' THEN 'skipped'
               WHEN starts_with(source_prefix, destination_prefix)
                    OR starts_with(destination_prefix, source_prefix) THEN 'rejected'
               WHEN row_number() OVER (PARTITION BY run_id, source_prefix, destination_prefix
                                       ORDER BY requested_at, request_id) > 1 THEN 'repeat'
               ELSE 'archived'
           END AS status
    FROM archive_requests
) decided
