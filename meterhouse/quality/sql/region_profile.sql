SELECT *, row_number() OVER (
         ORDER BY total_credit_usage NULLS LAST, region NULLS LAST
       )::INTEGER AS position
FROM (
  SELECT region, count(*) AS row_count, round(sum(credit_usage), 2) AS total_credit_usage,
         round(avg(credit_usage), 4) AS avg_credit_usage
  FROM raw_billing GROUP BY region
)
