WITH cells AS (
  UNPIVOT (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * EXCLUDE (partition_date) REPLACE (credit_usage + 0 AS credit_usage)
          FROM raw_billing)
  ) ON COLUMNS(*) INTO NAME column_name VALUE value
), counts AS (
  SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM raw_billing) AS row_count,
       ((SELECT count(*) FROM raw_billing) - coalesce(sum(n), 0))::BIGINT AS null_count,
       count(value) AS distinct_count, coalesce(max(n), 0) AS top_value_rows,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(value))::INTEGER END AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (partition_date) FROM raw_billing)
LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_type
