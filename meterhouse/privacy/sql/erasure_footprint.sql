WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM raw_billing),
own AS (FROM raw_billing SEMI JOIN erasure_requests USING (user_id)),
traceable AS (
  SELECT mine.user_id, row_id
  FROM (SELECT DISTINCT user_id, resource_id FROM own) mine JOIN numbered USING (resource_id)
  WHERE numbered.user_id IS DISTINCT FROM mine.user_id
  UNION
  SELECT mine.user_id, row_id
  FROM (SELECT DISTINCT user_id, invoice_id FROM own) mine JOIN numbered USING (invoice_id)
  WHERE numbered.user_id IS DISTINCT FROM mine.user_id
)
SELECT user_id, count(*) AS request_count, min(requested_at) AS first_requested_at,
       (SELECT count(*) FROM own WHERE user_id = r.user_id) AS own_rows,
       (SELECT count(DISTINCT partition_date) FROM own WHERE user_id = r.user_id)
         AS partition_count,
       (SELECT count(*) FROM traceable WHERE user_id = r.user_id) AS traceable_rows
FROM erasure_requests r
WHERE user_id IS NOT NULL
GROUP BY user_id
