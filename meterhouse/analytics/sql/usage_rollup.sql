SELECT grouping(usage_month, region, service_tier, resource_type)::INTEGER AS rolled_up,
       currency, usage_month, region, service_tier, resource_type,
       sum(-credit_usage) AS total_credits, count(*) AS operation_count,
       count(DISTINCT user_id) AS user_count, avg(success::INTEGER) AS success_rate
FROM (SELECT *, date_trunc('month', "timestamp")::DATE AS usage_month FROM raw_billing)
GROUP BY currency, CUBE (usage_month, region, service_tier, resource_type)
