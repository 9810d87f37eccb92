WITH hours AS (
  SELECT date_trunc('month', "timestamp")::DATE AS usage_month, region, resource_type,
         date_trunc('hour', "timestamp") AS peak_hour,
         count(DISTINCT resource_id) AS peak_resources, count(*) AS peak_operations
  FROM raw_billing
  WHERE "timestamp" IS NOT NULL AND resource_id IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(peak_resources) OVER same_month / (24 * day(last_day(usage_month))) AS mean_resources
FROM hours
WINDOW same_month AS (PARTITION BY usage_month, region, resource_type)
QUALIFY row_number() OVER (same_month ORDER BY peak_resources DESC, peak_hour) = 1
