-- with: rule_counts
SELECT model, column_name,
       CASE WHEN skipped THEN 'skipped' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN NOT skipped THEN model_rows END AS model_rows,
       CASE WHEN NOT skipped THEN failures END AS failures
FROM (
  SELECT *, model <> 'stg_billing'
            AND EXISTS (FROM rule_counts WHERE model = 'stg_billing' AND failures > 0) AS skipped
  FROM rule_counts
)
