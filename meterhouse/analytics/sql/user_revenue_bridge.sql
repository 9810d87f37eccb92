-- with: priced_rows
WITH active AS (
  SELECT user_id, currency, usage_month, sum(credits) AS credits FROM priced_rows
  WHERE user_id IS NOT NULL AND currency IS NOT NULL GROUP BY ALL
), before AS (
  SELECT * REPLACE ((usage_month + INTERVAL 1 MONTH)::DATE AS usage_month) FROM active
), firsts AS (
  SELECT user_id, currency, min(usage_month) AS first_month FROM active GROUP BY ALL
), moves AS (
  SELECT usage_month, currency, coalesce(b.credits, 0) AS was, coalesce(a.credits, 0) AS now,
         CASE WHEN a.credits IS NULL THEN 'lost' WHEN b.credits IS NOT NULL THEN 'kept'
              WHEN first_month < usage_month THEN 'returned' ELSE 'new' END AS movement
  FROM active a FULL JOIN before b USING (user_id, currency, usage_month)
  JOIN firsts USING (user_id, currency)
)
SELECT usage_month, currency, movement, count(*) AS user_count,
       sum(was) AS previous_credits, sum(now) AS current_credits,
       sum(greatest(now - was, 0)) AS gained_credits, sum(greatest(was - now, 0)) AS dropped_credits
FROM moves WHERE usage_month <= (SELECT max(partition_date) FROM raw_billing) GROUP BY ALL
