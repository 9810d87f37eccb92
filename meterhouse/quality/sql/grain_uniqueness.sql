SELECT "timestamp", resource_id, operation_type, count(*) AS row_count,
       count(DISTINCT (user_id, credit_usage, region, service_tier, success, resource_type,
                       invoice_id, currency)) AS version_count,
       count(DISTINCT partition_date) AS file_count
FROM raw_billing
GROUP BY ALL
HAVING count(*) > 1
