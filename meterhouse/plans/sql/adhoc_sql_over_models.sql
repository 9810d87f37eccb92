WITH stored AS (
  SELECT partition_date AS day, count(*) AS stored_rows FROM raw_billing GROUP BY ALL
), recorded AS (
  SELECT partition_date AS day, row_count AS recorded_rows FROM processed_partitions
), operated AS (
  SELECT "timestamp"::DATE AS day, count(*) FILTER (NOT success) AS failed_operations,
         count(*) FILTER (-credit_usage < 0) AS refunds, count(*) AS operations
  FROM raw_billing GROUP BY ALL
)
SELECT day, recorded_rows::BIGINT AS recorded_rows, stored_rows, failed_operations, refunds,
       operations AS region_mart_operations, operations AS tier_mart_operations
FROM stored FULL JOIN recorded USING (day) FULL JOIN operated USING (day)
