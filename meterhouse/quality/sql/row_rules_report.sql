SELECT rule, count(*) FILTER (holds) AS passed_rows, count(*) FILTER (NOT holds) AS failed_rows,
       count(partition_date) FILTER (holds IS NULL) AS unknown_rows
FROM (
  SELECT rule, partition_date,
         CASE rule
           WHEN 'positive_credits' THEN isfinite(credit_usage) AND credit_usage < 0
           WHEN 'known_currency' THEN currency IN ('EUR', 'USD', 'JPY')
           WHEN 'labels_match_file'
             THEN year || '-' || month || '-' || day = strftime(partition_date, '%Y-%-m-%-d')
           ELSE "timestamp"::DATE = partition_date
         END AS holds
  FROM unnest(['positive_credits', 'known_currency', 'labels_match_file', 'time_matches_file'])
       AS rules(rule)
  LEFT JOIN raw_billing ON true
)
GROUP BY rule
