-- with: daily_files, split_lines
WITH header_fields AS (
  SELECT path, partition_date, len(names) AS width,
         unnest(names) AS column_name, generate_subscripts(names, 1) AS position
  FROM daily_files
), cells AS (
  SELECT path, len(fields) AS width, unnest(fields) AS value, unnest(fits) AS fit,
         generate_subscripts(fields, 1) AS position
  FROM split_lines
)
SELECT partition_date, position::INTEGER AS position, column_name,
       CASE WHEN bool_and(fit['boolean']) THEN 'boolean'
            WHEN bool_and(fit['bigint']) THEN 'bigint'
            WHEN bool_and(fit['double']) THEN 'double'
            WHEN bool_and(fit['timestamp']) THEN 'timestamp'
            ELSE 'string' END AS column_type,
       count(value) AS value_count,
       coalesce(column_name = [
         'timestamp', 'resource_id', 'user_id', 'credit_usage', 'region', 'service_tier',
         'operation_type', 'success', 'resource_type', 'invoice_id', 'currency',
         'year', 'month', 'day'][position], false) AS name_matches
FROM header_fields LEFT JOIN (FROM cells WHERE value IS NOT NULL) USING (path, width, position)
GROUP BY partition_date, position, column_name
