-- Cost usage load: blanks to null, required id and quantity, repeated (id, quantity) flagged.
WITH u AS (
    SELECT nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name, nullif(category_1, '') AS category_1,
           nullif(category_level_2, '') AS category_level_2, nullif(usage_location, '') AS usage_location, usage_date,
           nullif(month, '') AS month, quantity_used, nullif(units, '') AS units, nullif(site, '') AS site,
           nullif(leafy_or_hardy, '') AS leafy_or_hardy, unit_price, usage_value, nullif(currency, '') AS currency, kurs,
           final_usage, nullif(location, '') AS location
    FROM cogs_usage
), up AS (SELECT * FROM u WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL),
ud AS (SELECT DISTINCT * FROM up)
SELECT 'passed' AS outcome, usage_id, item_name, category_1, category_level_2, usage_location, usage_date, month, quantity_used, units, site, leafy_or_hardy, unit_price, usage_value, currency, kurs, final_usage, location, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime,
       (count(*) OVER (PARTITION BY usage_id, quantity_used) > 1)::INT AS duplicate_flag,
       CAST(NULL AS INT) AS usage_id_null_flag, CAST(NULL AS INT) AS quantity_used_null_flag
FROM up
UNION ALL
SELECT 'error', usage_id, item_name, category_1, category_level_2, usage_location, usage_date, month, quantity_used, units, site, leafy_or_hardy, unit_price, usage_value, currency, kurs, final_usage, location, TIMESTAMP '2025-12-31 18:00:00', NULL, (usage_id IS NULL)::INT, (quantity_used IS NULL)::INT
FROM u WHERE usage_id IS NULL OR quantity_used IS NULL
