-- with: readable_files, file_rows
WITH kept AS (FROM file_rows INTERSECT ALL FROM raw_billing),
     added AS (FROM file_rows EXCEPT ALL FROM raw_billing),
     removed AS (FROM raw_billing EXCEPT ALL FROM file_rows)
SELECT *, added_rows + removed_rows > 0 AS needs_reload
FROM (
  SELECT partition_date,
         (SELECT count(*) FROM kept WHERE partition_date = f.partition_date) AS unchanged_rows,
         (SELECT count(*) FROM added WHERE partition_date = f.partition_date) AS added_rows,
         (SELECT count(*) FROM removed WHERE partition_date = f.partition_date) AS removed_rows
  FROM readable_files f SEMI JOIN processed_partitions USING (partition_date)
)
