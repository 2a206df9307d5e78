-- Top ten materials by cost per site and year.
WITH u AS (
    SELECT nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name, nullif(category_1, '') AS category_1,
           nullif(category_level_2, '') AS category_level_2, nullif(usage_location, '') AS usage_location, usage_date,
           nullif(month, '') AS month, quantity_used, nullif(units, '') AS units, nullif(site, '') AS site,
           nullif(leafy_or_hardy, '') AS leafy_or_hardy, unit_price, usage_value, nullif(currency, '') AS currency, kurs,
           final_usage, nullif(location, '') AS location
    FROM cogs_usage
), up AS (SELECT * FROM u WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL),
ud AS (SELECT DISTINCT * FROM up), s AS (
    SELECT site, year(usage_date) AS year, item_name, sum(final_usage) AS final_usage_idr
    FROM ud WHERE item_name IS NOT NULL GROUP BY 1, 2, 3
), r AS (SELECT *, row_number() OVER (PARTITION BY site, year ORDER BY final_usage_idr DESC NULLS LAST, item_name ASC) AS rank FROM s)
SELECT site, CAST(year AS INT) AS year, CAST(rank AS INT) AS rank, item_name, final_usage_idr FROM r WHERE rank <= 10
