SELECT "timestamp"::DATE AS operation_date, region, currency,
       count(*) FILTER (NOT late) AS first_operations, count(*) AS final_operations,
       sum(-credit_usage) FILTER (NOT late) AS first_credits, sum(-credit_usage) AS final_credits,
       count(DISTINCT partition_date) FILTER (late) AS restatements,
       max(partition_date) FILTER (late) AS last_restated_on
FROM (SELECT *, partition_date > "timestamp"::DATE AS late FROM raw_billing)
GROUP BY ALL
HAVING bool_or(late)
