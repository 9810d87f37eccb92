SELECT "timestamp"::DATE AS operation_date, region, currency, sum(-credit_usage) AS total_credits,
       count(*) AS operation_count, avg(success::INTEGER) AS success_rate, frozen
FROM (SELECT *, coalesce("timestamp" < TIMESTAMP '2024-04-01', false) AS frozen FROM raw_billing)
WHERE CASE WHEN frozen THEN partition_date < DATE '2024-05-01'
           ELSE partition_date >= DATE '2024-04-01' END
GROUP BY ALL
