-- Row count of every staging table.
SELECT 'veg_master' AS table_name, count(*) AS row_count FROM veg_master
UNION ALL SELECT 'sku_master', count(*) FROM sku_master
UNION ALL SELECT 'gh_construction', count(*) FROM gh_construction
UNION ALL SELECT 'batch_stage', count(*) FROM batch_stage
UNION ALL SELECT 'gh_status', count(*) FROM gh_status
UNION ALL SELECT 'crew_history', count(*) FROM crew_history
UNION ALL SELECT 'daily_inbound', count(*) FROM daily_inbound
UNION ALL SELECT 'packing_house', count(*) FROM packing_house
UNION ALL SELECT 'cogs_usage', count(*) FROM cogs_usage
UNION ALL SELECT 'material_master', count(*) FROM material_master
UNION ALL SELECT 'unit_master', count(*) FROM unit_master
UNION ALL SELECT 'yield_curve', count(*) FROM yield_curve
