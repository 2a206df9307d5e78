-- Greenhouse master: renamed, table count parsed, repeated codes rejected, null codes and
-- codes with stray white space reported.
WITH r AS (
    SELECT phase, phase_breakdown, site, nama_gh AS gh_long_name, "type" AS construction_type, area_sqm,
           gable AS no_of_gables,
           coalesce(CASE WHEN isnan(try_cast(trim("table") AS DOUBLE)) OR isinf(try_cast(trim("table") AS DOUBLE)) THEN NULL
                         ELSE CAST(trunc(try_cast(trim("table") AS DOUBLE)) AS BIGINT) END, 0) AS no_of_tables,
           holes_or_polybag AS no_of_polybags, tandon AS tandon_name, tandon_netsuite, gh_code, gh_code_lama,
           phase_complete, tank_assign
    FROM gh_construction
), f AS (
    SELECT *,
           CASE WHEN gh_code IS NOT NULL THEN count(*) OVER (PARTITION BY gh_code) END AS gh_name_count,
           (gh_code IS NULL)::INT AS gh_name_na
    FROM r
), g AS (
    SELECT *, coalesce((gh_name_count > 1)::INT, 0) AS flagging, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime
    FROM f
)
SELECT 'passed' AS outcome, * FROM g WHERE flagging = 0
UNION ALL
SELECT 'error' AS outcome, * FROM g WHERE flagging = 1 OR gh_code IS NULL
UNION ALL
SELECT 'error' AS outcome, * FROM g
WHERE starts_with(gh_code, ' ') OR ends_with(gh_code, ' ') OR regexp_matches(gh_code, '\s{2,}')
