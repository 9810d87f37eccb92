WITH kept AS (
  FROM raw_billing
  WHERE COLUMNS(['timestamp', 'user_id', 'credit_usage', 'region', 'currency', 'service_tier',
                 'operation_type']) IS NOT NULL
)
SELECT "timestamp"::DATE AS operation_date, region, currency, sum(-credit_usage) AS total_credits,
       count(*) AS operation_count, avg(success::INTEGER) AS success_rate,
       (SELECT count(*) FROM raw_billing) - (SELECT count(*) FROM kept) AS quarantined_rows
FROM kept
GROUP BY operation_date, region, currency
