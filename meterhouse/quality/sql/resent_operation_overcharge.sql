SELECT invoice_id, currency, count(*) FILTER (surplus) AS surplus_rows,
       sum(-credit_usage) FILTER (surplus) AS surplus_credits,
       count(*) AS billed_rows, sum(-credit_usage) AS billed_credits
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY "timestamp", resource_id, user_id, credit_usage, region, service_tier,
                        operation_type, success, resource_type, invoice_id, currency
         ) > 1 AS surplus
  FROM raw_billing
)
GROUP BY ALL
HAVING bool_or(surplus)
