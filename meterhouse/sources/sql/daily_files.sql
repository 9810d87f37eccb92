-- The source's daily files, with the fields of their headers.
SELECT * FROM (
  SELECT path, published_at, header,
         CASE WHEN regexp_full_match(path, 'year=\d{4}/month=\d\d/day=\d\d/billing\.csv')
              THEN try_cast(path[6:9] || '-' || path[17:18] || '-' || path[24:25] AS DATE)
         END AS partition_date,
         CASE WHEN header <> ''
               AND regexp_full_match(header || ',', '(("([^"]|"")*"|[^",]*),)+')
              THEN [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                    FOR f IN regexp_extract_all(header || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
         END AS names
  FROM billing_files
)
WHERE partition_date IS NOT NULL
