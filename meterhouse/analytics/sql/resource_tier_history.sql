WITH instants AS (
  SELECT resource_id, "timestamp", max(service_tier) AS service_tier, count(*) AS n
  FROM raw_billing
  WHERE COLUMNS(['resource_id', 'timestamp', 'service_tier']) IS NOT NULL
  GROUP BY ALL
), numbered AS (
  SELECT *, sum(changed::INTEGER) OVER (PARTITION BY resource_id ORDER BY "timestamp") AS period
  FROM (
    SELECT *, service_tier IS DISTINCT FROM lag(service_tier) OVER (
             PARTITION BY resource_id ORDER BY "timestamp"
           ) AS changed
    FROM instants
  )
)
SELECT resource_id, min("timestamp") AS valid_from, lead(min("timestamp")) OVER periods AS valid_to,
       service_tier, lag(service_tier) OVER periods AS previous_tier,
       sum(n)::BIGINT AS operation_count
FROM numbered
GROUP BY resource_id, period, service_tier
WINDOW periods AS (PARTITION BY resource_id ORDER BY period)
