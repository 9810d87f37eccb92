SELECT * FROM (
  SELECT invoice_id, currency,
         coalesce(sum(-credit_usage) FILTER (isfinite(credit_usage) AND credit_usage < 0), 0)
           AS charged_credits,
         coalesce(sum(credit_usage) FILTER (isfinite(credit_usage) AND credit_usage > 0), 0)
           AS refunded_credits,
         count(*) AS operation_count,
         min("timestamp") AS first_operation_at, max("timestamp") AS last_operation_at
  FROM raw_billing GROUP BY ALL
) JOIN (
  SELECT invoice_id, count(DISTINCT user_id) AS invoice_users,
         count(DISTINCT currency) AS invoice_currencies
  FROM raw_billing GROUP BY ALL
) USING (invoice_id)
