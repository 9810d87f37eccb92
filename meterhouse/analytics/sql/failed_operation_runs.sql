WITH attempts AS (
  SELECT DISTINCT resource_id, operation_type, "timestamp", success FROM raw_billing
  WHERE COLUMNS(['resource_id', 'operation_type', 'timestamp', 'success']) IS NOT NULL
), numbered AS (
  SELECT *, sum(success::INTEGER) OVER timeline AS successes_before,
         lead("timestamp") OVER timeline AS next_at
  FROM attempts
  WINDOW timeline AS (PARTITION BY resource_id, operation_type ORDER BY "timestamp", success)
)
SELECT resource_id, operation_type, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS failures, last(next_at ORDER BY "timestamp") AS recovered_at
FROM numbered
WHERE NOT success
GROUP BY resource_id, operation_type, successes_before
HAVING count(*) >= 2
