-- with: candidate_days, pending_partitions
SELECT (SELECT count(*) FROM candidate_days) AS candidate_count,
       (SELECT count(*) FROM processed_partitions) AS processed_count,
       (SELECT count(*) FROM pending_partitions) AS pending_count
