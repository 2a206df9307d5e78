-- Distinct codes with leading, trailing or doubled white space.
WITH v AS (
    SELECT 'gh_construction' AS table_name, 'gh_code' AS column_name, gh_code AS value FROM gh_construction
    UNION ALL SELECT 'batch_stage', 'gh_name', gh_name FROM batch_stage
    UNION ALL SELECT 'batch_stage', 'batch_id', batch_id FROM batch_stage
    UNION ALL SELECT 'daily_inbound', 'gh_name', gh_name FROM daily_inbound
    UNION ALL SELECT 'daily_inbound', 'batch_number', batch_number FROM daily_inbound
    UNION ALL SELECT 'daily_inbound', 'sku_name', sku_name FROM daily_inbound
), f AS (
    SELECT *, starts_with(value, ' ') AS "leading", ends_with(value, ' ') AS "trailing",
           regexp_matches(value, '\s{2,}') AS doubled
    FROM v WHERE value IS NOT NULL
)
SELECT table_name, column_name, value, "leading", "trailing", doubled, count(*) AS rows
FROM f WHERE "leading" OR "trailing" OR doubled GROUP BY ALL
