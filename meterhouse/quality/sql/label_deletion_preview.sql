-- with: pending_partitions
SELECT pending.partition_date AS pending_date, raw.partition_date, currency,
       count(*) AS row_count, sum(-credit_usage) AS total_credits
FROM raw_billing raw JOIN pending_partitions pending
  ON try(make_date(year, month, day)) = pending.partition_date
WHERE raw.partition_date <> pending.partition_date
GROUP BY ALL
