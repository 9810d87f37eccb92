SELECT "timestamp"::DATE AS operation_date, currency,
       count(*) AS raw_operations, sum(-credit_usage) AS raw_credits,
       count(DISTINCT [region]) AS region_rows,
       count(*) AS region_operations, sum(-credit_usage) AS region_credits,
       count(DISTINCT [service_tier, operation_type]) AS tier_rows,
       count(*) AS tier_operations, sum(-credit_usage) AS tier_credits
FROM raw_billing
GROUP BY ALL
