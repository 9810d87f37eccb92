-- with: priced_rows
SELECT invoice_id, currency, usage_month,
       coalesce(sum(credits) FILTER (NOT late), 0) AS invoiced_credits,
       sum(credits) FILTER (late) AS adjustment_credits,
       count(*) FILTER (late) AS late_operations, max(partition_date) AS last_arrival
FROM (SELECT *, partition_date - last_day(usage_month) > 3 AS late FROM priced_rows)
WHERE invoice_id IS NOT NULL
GROUP BY ALL
HAVING bool_or(late)
