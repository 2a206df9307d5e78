-- Usage quantities in their unit's conversion unit.
WITH u AS (
    SELECT nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name, nullif(category_1, '') AS category_1,
           nullif(category_level_2, '') AS category_level_2, nullif(usage_location, '') AS usage_location, usage_date,
           nullif(month, '') AS month, quantity_used, nullif(units, '') AS units, nullif(site, '') AS site,
           nullif(leafy_or_hardy, '') AS leafy_or_hardy, unit_price, usage_value, nullif(currency, '') AS currency, kurs,
           final_usage, nullif(location, '') AS location
    FROM cogs_usage
), up AS (SELECT * FROM u WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL),
ud AS (SELECT DISTINCT * FROM up), pr AS (
    SELECT unit_id, count(*) AS n, min(unit_name_conv) AS conv, min(rate_conv) AS rate FROM (
        SELECT DISTINCT unit_id, unit_name_conv, rate_conv FROM unit_master
        WHERE unit_id IS NOT NULL AND unit_name_conv IS NOT NULL AND rate_conv IS NOT NULL) GROUP BY unit_id
)
SELECT up.usage_id, up.usage_date, up.item_name, up.quantity_used, up.units,
       CASE WHEN pr.n = 1 THEN pr.conv END AS conv_unit,
       CASE WHEN pr.n = 1 THEN up.quantity_used * pr.rate END AS conv_quantity,
       CASE WHEN pr.n = 1 THEN 'ok' WHEN pr.n IS NULL THEN 'unknown' ELSE 'ambiguous' END AS unit_status
FROM up LEFT JOIN pr ON up.units = pr.unit_id
