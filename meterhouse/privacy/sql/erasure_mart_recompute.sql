-- with: erase_users
SELECT *, EXISTS (
         FROM raw_billing SEMI JOIN erasure_requests USING (user_id)
         WHERE "timestamp"::DATE IS NOT DISTINCT FROM operation_date
       ) AS recomputed
FROM (
  SELECT "timestamp"::DATE AS operation_date, region, currency, sum(-credit_usage) AS total_credits,
         count(*) AS operation_count, avg(success::INTEGER) AS success_rate
  FROM erase_users GROUP BY ALL
)
