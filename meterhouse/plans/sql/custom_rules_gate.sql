WITH good AS (
  FROM raw_billing
  WHERE COLUMNS(['timestamp', 'user_id', 'credit_usage', 'region', 'currency', 'service_tier',
                 'operation_type']) IS NOT NULL
), counts(place, rule, model, n) AS (
  SELECT 1, 'known_currency', 'stg_billing', count(*)
  FROM good WHERE currency NOT IN ('EUR', 'USD', 'JPY')
  UNION ALL SELECT 2, 'unique_operation', 'int_billing_enriched', count(*) FROM (
    SELECT 1 FROM good WHERE resource_id IS NOT NULL
    GROUP BY "timestamp", resource_id, operation_type HAVING count(*) > 1)
  UNION ALL SELECT 3, 'mostly_successful', 'mart_daily_usage_by_region', count(*) FROM (
    SELECT 1 FROM good GROUP BY "timestamp"::DATE, region, currency
    HAVING count(*) FILTER (NOT success) > count(*) FILTER (success))
), builds AS (
  SELECT build_number, place AS gate, n > 0 AS failed
  FROM (VALUES (1, 'mostly_successful'), (2, 'unique_operation')) gates(build_number, rule)
  JOIN counts USING (rule)
)
SELECT build_number, rule, model,
       CASE WHEN failed AND place > gate THEN 'skipped' WHEN n = 0 THEN 'pass'
            WHEN place = gate THEN 'fail' ELSE 'warn' END AS status,
       CASE WHEN NOT (failed AND place > gate) THEN n END AS failures, NOT failed AS build_passed
FROM builds, counts
