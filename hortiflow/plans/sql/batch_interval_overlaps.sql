-- Pairs of batches of one variety in one greenhouse whose growing periods overlap.
WITH s AS (
    SELECT DISTINCT batch_id, gh_name, vegetable_variety,
           CASE WHEN regexp_full_match(transplant_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transplant_date AS DATE) END AS transplant_date,
           coalesce(CASE WHEN regexp_full_match(batch_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_end_date AS DATE) END, DATE '2099-12-31') AS batch_end_date
    FROM batch_stage
), s2 AS (SELECT * FROM s WHERE batch_id IS NOT NULL AND transplant_date IS NOT NULL),
p AS (
    SELECT a.gh_name, a.vegetable_variety, a.batch_id AS batch_id_a, b.batch_id AS batch_id_b,
           greatest(a.transplant_date, b.transplant_date) AS overlap_start, least(a.batch_end_date, b.batch_end_date) AS overlap_end
    FROM s2 a JOIN s2 b ON a.gh_name = b.gh_name AND a.vegetable_variety = b.vegetable_variety AND a.batch_id < b.batch_id
    WHERE greatest(a.transplant_date, b.transplant_date) <= least(a.batch_end_date, b.batch_end_date)
)
SELECT gh_name, vegetable_variety, batch_id_a, batch_id_b, overlap_start, overlap_end,
       CAST(datediff('day', overlap_start, overlap_end) + 1 AS INT) AS overlap_days
FROM p
