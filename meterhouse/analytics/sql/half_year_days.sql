SELECT day::DATE AS operation_date
FROM generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY) AS days(day)
