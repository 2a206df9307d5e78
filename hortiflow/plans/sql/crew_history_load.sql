-- Crew history: rows naming a greenhouse pass; rows with any null are reported.
WITH c AS (
    SELECT gh_name, pic_1 AS farmer_name, block_leader, agronomist, hand_over_date AS ho_date,
           end_date_helper AS end_date, TIMESTAMPTZ '2025-12-31 18:00:00+00' AS loading_datetime,
           (gh_name IS NULL OR pic_1 IS NULL OR block_leader IS NULL OR agronomist IS NULL
            OR hand_over_date IS NULL OR end_date_helper IS NULL) AS has_null
    FROM crew_history
)
SELECT 'passed' AS outcome, * EXCLUDE (has_null) FROM c WHERE gh_name IS NOT NULL
UNION ALL
SELECT 'error' AS outcome, * EXCLUDE (has_null) FROM c WHERE has_null
