-- Suggested greenhouse codes for weighing names matching no code exactly.
WITH codes AS (SELECT DISTINCT gh_code FROM gh_construction WHERE gh_code IS NOT NULL),
norm AS (SELECT lower(regexp_replace(gh_code, '^\s+|\s+$', '', 'g')) AS nf, count(*) AS candidates, min(gh_code) AS one
         FROM codes GROUP BY 1),
names AS (SELECT gh_name, count(*) AS rows FROM daily_inbound WHERE gh_name IS NOT NULL GROUP BY gh_name)
SELECT n.gh_name, CASE WHEN coalesce(m.candidates, 0) = 1 THEN m.one END AS suggested_code,
       coalesce(m.candidates, 0) AS candidates, n.rows
FROM names n LEFT JOIN norm m ON lower(regexp_replace(n.gh_name, '^\s+|\s+$', '', 'g')) = m.nf
WHERE n.gh_name NOT IN (SELECT gh_code FROM codes)
