-- The nightly query over the published daily metrics: all of its rows.
SELECT * FROM daily_metrics
