-- with: split_lines
-- The non-empty lines, with a reason if they are malformed.
SELECT line_id, path, line, fields, bad_column,
       CASE WHEN len(fields) IS DISTINCT FROM 14 THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM (
  SELECT *,
         CASE WHEN len(fields) IS DISTINCT FROM 14 THEN NULL
              WHEN NOT fits[1]['timestamp'] THEN 'timestamp'
              WHEN NOT fits[3]['bigint'] THEN 'user_id'
              WHEN NOT fits[4]['double'] THEN 'credit_usage'
              WHEN NOT fits[8]['boolean'] THEN 'success'
              WHEN NOT fits[12]['int'] THEN 'year'
              WHEN NOT fits[13]['int'] THEN 'month'
              WHEN NOT fits[14]['int'] THEN 'day' END AS bad_column
  FROM split_lines
)
