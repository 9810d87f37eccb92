SELECT "timestamp"::DATE AS operation_date, currency, count(DISTINCT user_id) AS account_count,
       count(DISTINCT region || '/' || resource_id) AS placement_count,
       count(invoice_id) AS invoiced_operations, max(region) AS last_region,
       'last_account,last_invoice,last_placement' AS withheld_columns
FROM raw_billing
GROUP BY 1, 2
