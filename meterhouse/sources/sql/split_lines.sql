-- The non-empty lines with their fields, and for each field the types whose spelling it fits.
SELECT *,
       [CASE WHEN f IS NOT NULL THEN {
         'boolean': lower(f) IN ('true', 'false'),
         'int': regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS INTEGER) IS NOT NULL,
         'bigint': regexp_full_match(f, '-?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL,
         'double': regexp_full_match(f, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'),
         'timestamp': regexp_full_match(f, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?')
                      AND f[1:4] <> '0000' AND f[12:13] < '24' AND f[18:19] < '60'
                      AND try_cast(f AS TIMESTAMP) IS NOT NULL
       } END FOR f IN fields] AS fits
FROM (
  SELECT line_id, path, line,
         CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
              THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                    FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
         END AS fields
  FROM billing_lines
  WHERE line <> ''
)
