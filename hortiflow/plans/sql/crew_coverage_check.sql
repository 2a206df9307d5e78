-- Current crews per greenhouse code.
WITH cc AS (
    SELECT DISTINCT gh_name, pic_1, agronomist, block_leader FROM crew_history
    WHERE end_date_helper IS NULL OR end_date_helper = DATE '2099-12-30'
), n AS (SELECT gh_name, count(*) AS n FROM cc WHERE gh_name IS NOT NULL GROUP BY gh_name),
codes AS (SELECT DISTINCT gh_code FROM gh_construction WHERE gh_code IS NOT NULL)
SELECT gh_code, CAST(coalesce(n, 0) AS BIGINT) AS current_crews,
       CASE WHEN coalesce(n, 0) = 0 THEN 'none' WHEN n = 1 THEN 'one' ELSE 'several' END AS coverage
FROM codes LEFT JOIN n ON codes.gh_code = n.gh_name
