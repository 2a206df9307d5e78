-- Usage ids staged as two or more distinct rows, with the columns whose values differ.
WITH u AS (
    SELECT nullif(usage_id, '') AS usage_id, nullif(item_name, '') AS item_name, nullif(category_1, '') AS category_1,
           nullif(category_level_2, '') AS category_level_2, nullif(usage_location, '') AS usage_location, usage_date,
           nullif(month, '') AS month, quantity_used, nullif(units, '') AS units, nullif(site, '') AS site,
           nullif(leafy_or_hardy, '') AS leafy_or_hardy, unit_price, usage_value, nullif(currency, '') AS currency, kurs,
           final_usage, nullif(location, '') AS location
    FROM cogs_usage
), up AS (SELECT * FROM u WHERE usage_id IS NOT NULL AND quantity_used IS NOT NULL),
ud AS (SELECT DISTINCT * FROM up), d AS (SELECT usage_id, item_name, category_1, category_level_2, usage_location, usage_date, month, quantity_used, units, site, leafy_or_hardy, unit_price, usage_value, currency, kurs, final_usage, location, count(*) AS n FROM u WHERE usage_id IS NOT NULL GROUP BY ALL)
SELECT usage_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows, min(quantity_used) AS min_quantity,
       max(quantity_used) AS max_quantity,
       list_sort(list_filter([ CASE WHEN min(item_name) != max(item_name) THEN 'item_name' END, CASE WHEN min(category_1) != max(category_1) THEN 'category_1' END, CASE WHEN min(category_level_2) != max(category_level_2) THEN 'category_level_2' END, CASE WHEN min(usage_location) != max(usage_location) THEN 'usage_location' END, CASE WHEN min(usage_date) != max(usage_date) THEN 'usage_date' END, CASE WHEN min(month) != max(month) THEN 'month' END, CASE WHEN min(quantity_used) != max(quantity_used) THEN 'quantity_used' END, CASE WHEN min(units) != max(units) THEN 'units' END, CASE WHEN min(site) != max(site) THEN 'site' END, CASE WHEN min(leafy_or_hardy) != max(leafy_or_hardy) THEN 'leafy_or_hardy' END, CASE WHEN min(unit_price) != max(unit_price) THEN 'unit_price' END, CASE WHEN min(usage_value) != max(usage_value) THEN 'usage_value' END, CASE WHEN min(currency) != max(currency) THEN 'currency' END, CASE WHEN min(kurs) != max(kurs) THEN 'kurs' END, CASE WHEN min(final_usage) != max(final_usage) THEN 'final_usage' END, CASE WHEN min(location) != max(location) THEN 'location' END], lambda x: x IS NOT NULL)) AS changed_columns
FROM d GROUP BY usage_id HAVING count(*) >= 2
