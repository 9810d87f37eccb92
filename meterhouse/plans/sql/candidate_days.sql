-- The days that a run considers.
SELECT day::DATE AS partition_date,
       strftime(day, 'year=%Y/month=%m/day=%d/billing.csv') AS path
FROM generate_series(DATE '2024-01-01', DATE '2024-07-31', INTERVAL 1 DAY) AS days(day)
