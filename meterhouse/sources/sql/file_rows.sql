-- with: readable_files, typed_lines
-- The rows of the readable daily files, as the raw table would store them.
SELECT typed_lines.* EXCLUDE (path), partition_date
FROM typed_lines JOIN readable_files USING (path)
