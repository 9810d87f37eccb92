SELECT *, sum(row_count) OVER (PARTITION BY region ORDER BY delay_days)
          / sum(row_count) OVER (PARTITION BY region) AS arrived_share
FROM (
  SELECT region, (partition_date - "timestamp"::DATE)::INTEGER AS delay_days, count(*) AS row_count
  FROM raw_billing WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
