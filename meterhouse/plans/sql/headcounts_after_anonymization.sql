-- Dates before the cutoff count the identifiers as they were. At other dates, a row from a file
-- before the cutoff counts as anonymized.
WITH operations AS (
  SELECT "timestamp"::DATE AS operation_date, currency, user_id, invoice_id,
         partition_date < DATE '2024-04-01'
           AND NOT coalesce(operation_date < DATE '2024-04-01', false) AS anonymized
  FROM raw_billing
)
SELECT operation_date, currency,
       count(DISTINCT if(anonymized AND user_id IS NOT NULL, -1, user_id)) AS active_users,
       count(invoice_id) FILTER (NOT anonymized) AS invoiced_operations,
       count(*) AS operation_count
FROM operations GROUP BY ALL
