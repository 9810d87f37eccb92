SELECT partition_date, row_count::BIGINT AS recorded_rows, coalesce(stored, 0) AS stored_rows,
       coalesce(stored - labelled, 0) AS mislabelled_rows,
       CASE WHEN row_count IS NULL THEN 'unrecorded'
            WHEN row_count = coalesce(labelled, 0) THEN 'ok'
            ELSE 'count_differs' END AS status
FROM (
  SELECT partition_date, count(*) AS stored,
         count(*) FILTER (try(make_date(year, month, day)) = partition_date) AS labelled
  FROM raw_billing GROUP BY partition_date
) FULL JOIN processed_partitions USING (partition_date)
