-- Monthly cost per site and material category from distinct passed usage rows.
WITH u AS (
    SELECT nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name, nullif(category_1, '') AS category_1,
           nullif(category_level_2, '') AS category_level_2, nullif(usage_location, '') AS usage_location, usage_date,
           nullif(month, '') AS month, quantity_used, nullif(units, '') AS units, nullif(site, '') AS site,
           nullif(leafy_or_hardy, '') AS leafy_or_hardy, unit_price, usage_value, nullif(currency, '') AS currency, kurs,
           final_usage, nullif(location, '') AS location
    FROM cogs_usage
), up AS (SELECT * FROM u WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL),
ud AS (SELECT DISTINCT * FROM up)
SELECT month, site, category_1, count(*) AS usage_rows, count(DISTINCT item_name) AS distinct_items,
       sum(final_usage) AS final_usage_idr, count(*) FILTER (WHERE currency = 'USD') AS usd_rows
FROM ud GROUP BY 1, 2, 3
