SELECT * FROM raw_billing WHERE partition_date >= DATE '2024-04-01'
UNION ALL
SELECT * REPLACE (NULL AS resource_id, NULL AS invoice_id,
                  CASE WHEN user_id IS NOT NULL THEN -1 END AS user_id)
FROM raw_billing WHERE partition_date < DATE '2024-04-01'
