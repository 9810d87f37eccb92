-- with: staged_billing, daily_usage_by_region, usage_by_service_tier
-- Each not-null rule with its model's rows and the nulls among them.
SELECT model, column_name, model_rows, model_rows - filled AS failures
FROM (
  UNPIVOT (
    SELECT 'stg_billing' AS model, count(*) AS model_rows,
           count(COLUMNS(['operation_at', 'operation_date', 'credit_used', 'region', 'currency',
                          'user_id']))
    FROM staged_billing
    UNION ALL BY NAME
    SELECT 'int_billing_enriched' AS model, count(*) AS model_rows,
           count(COLUMNS(['operation_date', 'credit_used', 'currency']))
    FROM staged_billing
    UNION ALL BY NAME
    SELECT 'mart_daily_usage_by_region' AS model, count(*) AS model_rows,
           count(COLUMNS(['operation_date', 'region', 'currency']))
    FROM daily_usage_by_region
    UNION ALL BY NAME
    SELECT 'mart_usage_by_service_tier' AS model, count(*) AS model_rows,
           count(COLUMNS(['operation_date', 'service_tier', 'operation_type', 'currency']))
    FROM usage_by_service_tier
  ) ON COLUMNS(* EXCLUDE (model, model_rows)) INTO NAME column_name VALUE filled
)
