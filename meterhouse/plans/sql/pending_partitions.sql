-- with: candidate_days
SELECT partition_date, 'https://store.example/billing/' || path AS url
FROM candidate_days ANTI JOIN processed_partitions USING (partition_date)
