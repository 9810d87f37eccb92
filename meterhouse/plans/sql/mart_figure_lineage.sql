WITH files AS (
  SELECT 'region' AS mart, "timestamp"::DATE AS operation_date, region, NULL AS service_tier,
         NULL AS operation_type, currency, partition_date, count(*) AS n, sum(-credit_usage) AS credits
  FROM raw_billing GROUP BY "timestamp"::DATE, region, currency, partition_date
  UNION ALL
  SELECT 'tier', "timestamp"::DATE, NULL, service_tier, operation_type, currency, partition_date,
         count(*), sum(-credit_usage)
  FROM raw_billing GROUP BY "timestamp"::DATE, service_tier, operation_type, currency, partition_date
)
SELECT mart, operation_date, region, service_tier, operation_type, currency, partition_date, url,
       n AS file_operations, credits AS file_credits,
       (sum(n) OVER figure)::BIGINT AS mart_operations, sum(credits) OVER figure AS mart_credits
FROM files LEFT JOIN processed_partitions USING (partition_date)
WINDOW figure AS (PARTITION BY mart, operation_date, region, service_tier, operation_type, currency)
