SELECT partition_date, column_name, file_rows - filled AS null_rows, file_rows, url,
       CASE WHEN column_name IN ('service_tier', 'operation_type')
            THEN 'mart_usage_by_service_tier' ELSE 'stg_billing' END AS first_failing_model
FROM (
  UNPIVOT (
    SELECT partition_date, count(*) AS file_rows,
           count(COLUMNS(['timestamp', 'user_id', 'credit_usage', 'region', 'currency',
                          'service_tier', 'operation_type']))
    FROM raw_billing GROUP BY partition_date
  ) ON COLUMNS(* EXCLUDE (partition_date, file_rows)) INTO NAME column_name VALUE filled
) LEFT JOIN processed_partitions USING (partition_date)
WHERE filled < file_rows
