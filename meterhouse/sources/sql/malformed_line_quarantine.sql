-- with: daily_files, checked_lines
SELECT line_id, partition_date, reason, bad_column, line
FROM checked_lines JOIN daily_files USING (path)
WHERE reason IS NOT NULL
