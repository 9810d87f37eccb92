-- with: checked_lines
-- The well-formed lines as typed rows.
SELECT try_cast(fields[1] AS TIMESTAMP) AS "timestamp", fields[2] AS resource_id,
       try_cast(fields[3] AS BIGINT) AS user_id, try_cast(fields[4] AS DOUBLE) AS credit_usage,
       fields[5] AS region, fields[6] AS service_tier, fields[7] AS operation_type,
       lower(fields[8]) = 'true' AS success, fields[9] AS resource_type, fields[10] AS invoice_id,
       fields[11] AS currency, try_cast(fields[12] AS INTEGER) AS year,
       try_cast(fields[13] AS INTEGER) AS month, try_cast(fields[14] AS INTEGER) AS day, path
FROM checked_lines
WHERE reason IS NULL
