-- Latest status row per batch and greenhouse.
WITH c AS (
    SELECT batch_id, gh_name, status,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS start_date,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END, DATE '2099-12-31') AS end_date,
           actual_population, ingest_seq
    FROM gh_status
)
SELECT batch_id, gh_name, status, start_date, end_date, actual_population, ingest_seq,
       end_date = DATE '2099-12-31' AS is_open
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, gh_name ORDER BY start_date DESC NULLS LAST, ingest_seq DESC) AS rn FROM c)
WHERE rn = 1
