-- Batch master: population filled, dates parsed with an open end, greenhouse then
-- variety checked (null matches null), each failing row reported once.
WITH b AS (
    SELECT batch_id, gh_name, vegetable_variety,
           CASE WHEN regexp_full_match(batch_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_start_date AS DATE) END AS batch_start_date,
           CASE WHEN regexp_full_match(transplant_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transplant_date AS DATE) END AS transplant_date,
           coalesce(CASE WHEN regexp_full_match(batch_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_end_date AS DATE) END, DATE '2099-12-31') AS batch_end_date,
           CAST(trunc(coalesce(CASE WHEN isnan(number_population) THEN NULL ELSE number_population END, 0)) AS BIGINT) AS original_population
    FROM batch_stage
), k AS (
    SELECT b.*,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code IS NOT DISTINCT FROM b.gh_name) AS gh_ok,
           EXISTS (SELECT 1 FROM veg_master v WHERE v.vegetable_variant IS NOT DISTINCT FROM b.vegetable_variety) AS variety_ok
    FROM b
)
SELECT CASE WHEN gh_ok AND variety_ok THEN 'passed' ELSE 'error' END AS outcome,
       batch_id, gh_name, vegetable_variety, batch_start_date, transplant_date, batch_end_date, original_population,
       TIMESTAMPTZ '2025-12-31 18:00:00+00' AS loading_datetime,
       CASE WHEN NOT gh_ok THEN 'Foreign Key Check Failed: gh_name'
            WHEN NOT variety_ok THEN 'Foreign Key Check Failed: vegetable_variety' END AS error_type,
       CASE WHEN NOT gh_ok THEN 'No match found in the greenhouse master for gh_name.'
            WHEN NOT variety_ok THEN 'No match found in the variety master for vegetable_variety.' END AS error_description,
       CASE WHEN NOT (gh_ok AND variety_ok) THEN 1 END AS flagging
FROM k
