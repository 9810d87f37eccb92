WITH RECURSIVE holders AS (
  SELECT DISTINCT user_id, unnest(['r' || resource_id, 'i' || invoice_id]) AS identifier
  FROM raw_billing WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT a.user_id, b.user_id AS other
  FROM holders a JOIN holders b USING (identifier)
), reached(user_id, other) AS (
  SELECT DISTINCT user_id, user_id FROM holders
  UNION
  SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
