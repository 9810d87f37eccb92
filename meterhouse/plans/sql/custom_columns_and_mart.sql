SELECT "timestamp"::DATE AS operation_date, hour("timestamp")::INTEGER AS operation_hour,
       CASE WHEN NOT isfinite(credit_usage) THEN NULL WHEN credit_usage < 0 THEN 'charge'
            WHEN credit_usage = 0 THEN 'free' WHEN credit_usage > 0 THEN 'refund' END AS charge_kind,
       currency, sum(-credit_usage) AS total_credits, count(*) AS operation_count
FROM raw_billing
GROUP BY ALL
