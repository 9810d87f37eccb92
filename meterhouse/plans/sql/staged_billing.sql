SELECT "timestamp" AS operation_at, "timestamp"::DATE AS operation_date, resource_id, user_id,
       -credit_usage AS credit_used, region, service_tier, operation_type, success,
       success::INTEGER AS is_success_int, resource_type, invoice_id, currency, year, month, day
FROM raw_billing
