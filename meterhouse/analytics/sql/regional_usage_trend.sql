-- with: half_year_days
WITH busy AS (
  SELECT region, currency, "timestamp"::DATE AS operation_date, sum(-credit_usage) AS credits
  FROM raw_billing
  WHERE region IS NOT NULL AND currency IS NOT NULL AND operation_date IN (FROM half_year_days)
  GROUP BY ALL
), days AS (
  SELECT region, currency, operation_date, coalesce(credits, 0) AS total_credits
  FROM (SELECT DISTINCT region, currency FROM busy) CROSS JOIN half_year_days
  LEFT JOIN busy USING (region, currency, operation_date)
)
SELECT *,
       CASE WHEN operation_date >= DATE '2024-01-07'
            THEN avg(total_credits) OVER (series ROWS 6 PRECEDING) END AS mean_7d,
       lag(total_credits, 7) OVER series AS week_before,
       sum(total_credits) OVER (
         PARTITION BY region, currency, month(operation_date) ORDER BY operation_date
       ) AS month_to_date
FROM days
WINDOW series AS (PARTITION BY region, currency ORDER BY operation_date)
