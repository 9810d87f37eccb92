-- with: half_year_days
WITH days AS (
  SELECT region, operation_date, coalesce(n, 0) AS operation_count
  FROM (SELECT DISTINCT region FROM raw_billing WHERE region IS NOT NULL) CROSS JOIN half_year_days
  LEFT JOIN (
    SELECT region, "timestamp"::DATE AS operation_date, count(*) AS n FROM raw_billing GROUP BY ALL
  ) USING (region, operation_date)
), checked AS (
  SELECT today.*, median(earlier.operation_count) AS baseline
  FROM days today JOIN days earlier
    ON earlier.region = today.region
   AND today.operation_date - earlier.operation_date IN (7, 14, 21, 28)
  WHERE today.operation_date >= DATE '2024-01-29'
  GROUP BY ALL
)
SELECT *, CASE WHEN operation_count > baseline THEN 'surge' ELSE 'drop' END AS kind
FROM checked
WHERE baseline >= 2 AND (operation_count > 2 * baseline OR operation_count < baseline / 2)
