-- Status load: defaults, dates, repeated status keys quarantined, unknown batches rejected.
WITH c AS (
    SELECT batch_id, gh_name, status,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS start_date,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END, DATE '2099-12-31') AS end_date,
           vegetable_variety, leader, coalesce(pic, 'N/A') AS pic, coalesce(pic_2, 'N/A') AS pic_2,
           reason_to_exterminate, remarks, coalesce(actual_population, 0) AS actual_population, ingest_seq,
           '2025-12-31 18:00:00' AS loading_datetime
    FROM gh_status
), n AS (
    SELECT *,
           CASE WHEN batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
                 AND start_date IS NOT NULL AND status IS NOT NULL AND actual_population IS NOT NULL
                THEN count(*) OVER (PARTITION BY batch_id, gh_name, vegetable_variety, start_date, status, actual_population) END AS n,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = c.batch_id) AS batch_ok
    FROM c
)
SELECT CASE WHEN coalesce(n > 1, false) OR NOT batch_ok THEN 'error' ELSE 'passed' END AS outcome,
       batch_id, gh_name, status, start_date, end_date, vegetable_variety, leader, pic, pic_2,
       reason_to_exterminate, remarks, actual_population, ingest_seq, loading_datetime,
       CASE WHEN coalesce(n > 1, false) THEN 'Duplicate' WHEN NOT batch_ok THEN 'Not Passed FK Check' END AS error_flag,
       CASE WHEN coalesce(n > 1, false) THEN n END AS pk_count
FROM n
