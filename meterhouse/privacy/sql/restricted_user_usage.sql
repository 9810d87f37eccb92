SELECT user_id, date_trunc('month', "timestamp")::DATE AS usage_month, currency,
       sum(-credit_usage) AS total_credits, count(*) AS operation_count,
       count(*) FILTER (NOT success) AS failed_count,
       count(DISTINCT resource_id) AS resource_count,
       count(DISTINCT "timestamp"::DATE) AS active_days
FROM raw_billing
WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY ALL
