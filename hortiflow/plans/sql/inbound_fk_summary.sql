-- Per key rule of the weighing table: violations, null values and distinct unknown values.
WITH f AS (
    SELECT gh_name, sku_name, batch_number,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = d.gh_name) AS gh_found,
           EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = d.sku_name) AS sku_found,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = d.batch_number) AS batch_found
    FROM daily_inbound d
)
SELECT 'gh_name' AS rule, count(*) FILTER (WHERE NOT gh_found) AS violations, count(*) FILTER (WHERE gh_name IS NULL) AS null_values,
       count(DISTINCT gh_name) FILTER (WHERE NOT gh_found) AS distinct_bad_values, count(*) FILTER (WHERE NOT gh_found) > 0 AS any_violation FROM f
UNION ALL
SELECT 'sku_name', count(*) FILTER (WHERE NOT sku_found), count(*) FILTER (WHERE sku_name IS NULL),
       count(DISTINCT sku_name) FILTER (WHERE NOT sku_found), count(*) FILTER (WHERE NOT sku_found) > 0 FROM f
UNION ALL
SELECT 'batch_number', count(*) FILTER (WHERE NOT batch_found), count(*) FILTER (WHERE batch_number IS NULL),
       count(DISTINCT batch_number) FILTER (WHERE NOT batch_found), count(*) FILTER (WHERE NOT batch_found) > 0 FROM f
