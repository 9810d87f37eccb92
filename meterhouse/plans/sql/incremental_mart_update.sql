-- with: usage_by_service_tier
SELECT *, EXISTS (
         FROM raw_billing
         WHERE partition_date >= DATE '2024-06-24'
           AND "timestamp"::DATE IS NOT DISTINCT FROM operation_date
       ) AS rewritten
FROM usage_by_service_tier
