WITH spellings AS (
  SELECT column_name, spelling, count(*) AS row_count
  FROM (
    UNPIVOT raw_billing ON region, service_tier, operation_type, resource_type, currency
    INTO NAME column_name VALUE spelling
  )
  GROUP BY ALL
)
SELECT column_name, spelling, first(spelling) OVER variants AS usual_spelling, row_count,
       first(row_count) OVER variants AS usual_rows
FROM spellings
WINDOW variants AS (
  PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ')))
  ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
