-- with: priced_rows
SELECT usage_month, currency, row_number() OVER ranking::INTEGER AS position,
       user_id, total_credits,
       CASE WHEN sum(total_credits) OVER everyone > 0
            THEN sum(total_credits) OVER ranking / sum(total_credits) OVER everyone
       END AS cumulative_share
FROM (
  SELECT usage_month, currency, user_id, sum(credits) AS total_credits
  FROM priced_rows WHERE user_id IS NOT NULL AND currency IS NOT NULL GROUP BY ALL
)
WINDOW everyone AS (PARTITION BY usage_month, currency),
       ranking AS (PARTITION BY usage_month, currency ORDER BY total_credits DESC, user_id)
QUALIFY position <= 10
