-- Null, blank, padded and NaN counts per column of the weighing, packing and usage tables.
SELECT 'daily_inbound' AS table_name, 'ingest_seq' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ingest_seq IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(date, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(date) > 0 AND regexp_matches(date, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'batch_number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE batch_number IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(batch_number, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(batch_number) > 0 AND regexp_matches(batch_number, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'gh_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gh_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(gh_name, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(gh_name) > 0 AND regexp_matches(gh_name, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'sku_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sku_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(sku_name, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(sku_name) > 0 AND regexp_matches(sku_name, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'harvester_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE harvester_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(harvester_name, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(harvester_name) > 0 AND regexp_matches(harvester_name, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'bruto_kg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bruto_kg IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(bruto_kg)) AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'daily_inbound' AS table_name, 'input_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE input_time IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM daily_inbound
UNION ALL
SELECT 'packing_house' AS table_name, 'tanggal_proses' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tanggal_proses IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'tanggal_panen' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tanggal_panen IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'gh_actual' AS column_name, count(*) AS rows, count(*) FILTER (WHERE gh_actual IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(gh_actual, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(gh_actual) > 0 AND regexp_matches(gh_actual, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'harvest_variant_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE harvest_variant_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(harvest_variant_name, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(harvest_variant_name) > 0 AND regexp_matches(harvest_variant_name, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'harvest_name_final' AS column_name, count(*) AS rows, count(*) FILTER (WHERE harvest_name_final IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(harvest_name_final, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(harvest_name_final) > 0 AND regexp_matches(harvest_name_final, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'bruto_kg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bruto_kg IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(bruto_kg)) AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'netto_kg' AS column_name, count(*) AS rows, count(*) FILTER (WHERE netto_kg IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(netto_kg)) AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'waste_tangkai' AS column_name, count(*) AS rows, count(*) FILTER (WHERE waste_tangkai IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(waste_tangkai)) AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'packing_house' AS table_name, 'waste_buah_busuk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE waste_buah_busuk IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(waste_buah_busuk)) AS BIGINT) AS nans FROM packing_house
UNION ALL
SELECT 'cogs_usage' AS table_name, 'usage_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_id IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(usage_id, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(usage_id) > 0 AND regexp_matches(usage_id, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'item_name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE item_name IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(item_name, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(item_name) > 0 AND regexp_matches(item_name, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'category_1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category_1 IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(category_1, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(category_1) > 0 AND regexp_matches(category_1, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'category_level_2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category_level_2 IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(category_level_2, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(category_level_2) > 0 AND regexp_matches(category_level_2, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'usage_location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_location IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(usage_location, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(usage_location) > 0 AND regexp_matches(usage_location, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'usage_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_date IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'month' AS column_name, count(*) AS rows, count(*) FILTER (WHERE month IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(month, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(month) > 0 AND regexp_matches(month, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'quantity_used' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quantity_used IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(quantity_used)) AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'units' AS column_name, count(*) AS rows, count(*) FILTER (WHERE units IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(units, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(units) > 0 AND regexp_matches(units, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'site' AS column_name, count(*) AS rows, count(*) FILTER (WHERE site IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(site, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(site) > 0 AND regexp_matches(site, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'leafy_or_hardy' AS column_name, count(*) AS rows, count(*) FILTER (WHERE leafy_or_hardy IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(leafy_or_hardy, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(leafy_or_hardy) > 0 AND regexp_matches(leafy_or_hardy, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'unit_price' AS column_name, count(*) AS rows, count(*) FILTER (WHERE unit_price IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(unit_price)) AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'usage_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE usage_value IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(usage_value)) AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(currency, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(currency) > 0 AND regexp_matches(currency, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'kurs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE kurs IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(kurs)) AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'final_usage' AS column_name, count(*) AS rows, count(*) FILTER (WHERE final_usage IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS blanks, CAST(0 AS BIGINT) AS padded, CAST(count(*) FILTER (WHERE isnan(final_usage)) AS BIGINT) AS nans FROM cogs_usage
UNION ALL
SELECT 'cogs_usage' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE regexp_full_match(location, '[ \t\r\n]*')) AS BIGINT) AS blanks, CAST(count(*) FILTER (WHERE length(location) > 0 AND regexp_matches(location, '(^[ \t\r\n])|([ \t\r\n]$)')) AS BIGINT) AS padded, CAST(0 AS BIGINT) AS nans FROM cogs_usage
