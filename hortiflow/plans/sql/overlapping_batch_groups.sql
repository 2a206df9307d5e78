-- Batches grouped by chains of overlapping growing periods (recursive closure over pair links).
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
), nodes AS (SELECT DISTINCT gh_name, vegetable_variety, batch_id FROM s2),
links AS (
    SELECT gh_name, vegetable_variety, batch_id_a AS x, batch_id_b AS y FROM p
    UNION SELECT gh_name, vegetable_variety, batch_id_b, batch_id_a FROM p
), reach AS (
    SELECT * FROM (
        WITH RECURSIVE r(gh_name, vegetable_variety, x, y) AS (
            SELECT gh_name, vegetable_variety, batch_id, batch_id FROM nodes
            UNION
            SELECT r.gh_name, r.vegetable_variety, r.x, l.y FROM r JOIN links l
              ON r.gh_name = l.gh_name AND r.vegetable_variety = l.vegetable_variety AND r.y = l.x
        ) SELECT * FROM r)
), g AS (
    SELECT gh_name, vegetable_variety, x AS batch_id, min(y) AS group_id, count(DISTINCT y) AS group_size
    FROM reach GROUP BY gh_name, vegetable_variety, x
)
SELECT n.gh_name, n.vegetable_variety, n.batch_id, coalesce(g.group_id, n.batch_id) AS group_id,
       CAST(coalesce(g.group_size, 1) AS BIGINT) AS group_size
FROM nodes n LEFT JOIN g ON n.gh_name IS NOT DISTINCT FROM g.gh_name
    AND n.vegetable_variety IS NOT DISTINCT FROM g.vegetable_variety AND n.batch_id = g.batch_id
