-- with: half_year_days, priced_rows
WITH RECURSIVE busy AS (
  SELECT region, currency, "timestamp"::DATE AS operation_date, sum(credits) AS credits
  FROM priced_rows
  WHERE region IS NOT NULL AND currency IS NOT NULL AND operation_date IN (FROM half_year_days)
  GROUP BY ALL
), days AS MATERIALIZED (
  SELECT region, currency, operation_date, coalesce(credits, 0) AS total_credits
  FROM (SELECT DISTINCT region, currency FROM busy) CROSS JOIN half_year_days
  LEFT JOIN busy USING (region, currency, operation_date)
), smoothed AS (
  SELECT *, total_credits AS level, 0::DOUBLE AS trend
  FROM days WHERE operation_date = DATE '2024-01-01'
  UNION ALL
  SELECT d.*, 0.2 * d.total_credits + 0.8 * (s.level + s.trend) AS next_level,
         0.1 * (next_level - s.level) + 0.9 * s.trend
  FROM smoothed s JOIN days d
    ON d.region = s.region AND d.currency = s.currency AND d.operation_date = s.operation_date + 1
)
FROM smoothed
