-- with: daily_files, checked_lines
-- The daily files with a header of 14 fields and no malformed line.
SELECT path, partition_date, published_at
FROM daily_files
WHERE len(names) = 14 AND path NOT IN (SELECT path FROM checked_lines WHERE reason IS NOT NULL)
