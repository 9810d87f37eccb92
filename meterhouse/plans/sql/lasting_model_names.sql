-- with: erase_users
WITH stored AS (
  SELECT 'built' AS moment, * FROM raw_billing WHERE partition_date < DATE '2024-06-01'
  UNION ALL SELECT 'loaded', * FROM raw_billing
  UNION ALL SELECT 'erased', * FROM erase_users
), in_marts AS (
  FROM stored WHERE moment <> 'loaded'
  UNION ALL SELECT * REPLACE ('loaded' AS moment) FROM stored WHERE moment = 'built'
)
SELECT moment, relation, currency, count(*) AS row_count, sum(-credit_usage) AS total_credits
FROM stored, (VALUES ('raw_billing'), ('stg_billing'), ('int_billing_enriched')) names(relation)
GROUP BY ALL
UNION ALL
SELECT moment, 'mart_daily_usage_by_region', currency,
       count(DISTINCT ("timestamp"::DATE, region)), sum(-credit_usage)
FROM in_marts GROUP BY moment, currency
UNION ALL
SELECT moment, 'mart_usage_by_service_tier', currency,
       count(DISTINCT ("timestamp"::DATE, service_tier, operation_type)), sum(-credit_usage)
FROM in_marts GROUP BY moment, currency
UNION ALL
SELECT moment, 'processed_partitions', NULL, count(*), NULL
FROM processed_partitions, (VALUES ('built'), ('loaded'), ('erased')) moments(moment)
WHERE moment <> 'built' OR partition_date < DATE '2024-06-01' GROUP BY moment
