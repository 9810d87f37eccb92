SELECT "timestamp"::DATE AS operation_date, region, currency, sum(-credit_usage) AS total_credits,
       count(*) AS operation_count, avg(success::INTEGER) AS success_rate
FROM raw_billing
GROUP BY ALL
