-- with: priced_rows
SELECT usage_month, service_tier, currency, sum(credits) AS total_credits,
       sum(credits) / nullif(count(DISTINCT user_id), 0) AS credits_per_user,
       sum(credits) / nullif(count(DISTINCT resource_id), 0) AS credits_per_resource,
       median(credits) AS median_credits,
       coalesce(sum(credits) FILTER (NOT success), 0) AS failed_credits,
       coalesce(sum(credit_usage) FILTER (credit_usage > 0), 0) AS refunded_credits
FROM priced_rows
GROUP BY ALL
