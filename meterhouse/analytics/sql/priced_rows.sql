-- The rows with a time and a finite amount.
SELECT *, date_trunc('month', "timestamp")::DATE AS usage_month, -credit_usage AS credits
FROM raw_billing
WHERE "timestamp" IS NOT NULL AND isfinite(credit_usage)
