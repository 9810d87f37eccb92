-- with: priced_rows
WITH months AS (
  SELECT usage_month, service_tier, operation_type, currency, count(*) AS n, avg(credits) AS mean
  FROM priced_rows GROUP BY ALL
)
SELECT m.usage_month, service_tier, operation_type, currency,
       m.n AS operation_count, p.n AS previous_count,
       m.mean AS mean_credits, p.mean AS previous_mean,
       (m.n - p.n) * p.mean AS volume_effect, (m.mean - p.mean) * m.n AS price_effect
FROM months m JOIN months p USING (service_tier, operation_type, currency)
WHERE p.usage_month + INTERVAL 1 MONTH = m.usage_month
