-- with: priced_rows
WITH months AS (
  SELECT usage_month, region, currency, sum(credits) AS total_credits FROM priced_rows GROUP BY ALL
)
SELECT m.*,
       m.total_credits
         / nullif(sum(m.total_credits) OVER (PARTITION BY m.usage_month, m.currency), 0)
         AS currency_share,
       CASE WHEN p.total_credits > 0 THEN m.total_credits / p.total_credits END AS growth_factor
FROM months m LEFT JOIN months p
  ON p.usage_month + INTERVAL 1 MONTH = m.usage_month
 AND p.region IS NOT DISTINCT FROM m.region AND p.currency IS NOT DISTINCT FROM m.currency
