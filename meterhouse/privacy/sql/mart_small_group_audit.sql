SELECT mart, operation_date, region, service_tier, operation_type, currency,
       count(user_id) AS user_count, sum(n)::BIGINT AS operation_count,
       max(n) FILTER (user_id IS NOT NULL) AS top_user_operations
FROM (
  SELECT 'region' AS mart, "timestamp"::DATE AS operation_date, region, currency, user_id,
         count(*) AS n
  FROM raw_billing GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'tier' AS mart, "timestamp"::DATE AS operation_date, service_tier, operation_type,
         currency, user_id, count(*) AS n
  FROM raw_billing GROUP BY ALL
)
GROUP BY ALL
HAVING count(user_id) BETWEEN 1 AND 4
