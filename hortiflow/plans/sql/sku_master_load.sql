-- SKU master: renamed, required fields present, first row per code and variant name;
-- kept rows with any null are reported once more.
WITH r AS (
    SELECT sku_code AS harvest_code, sku_variant_name AS harvest_variant_name, sku_name AS harvest_name,
           sku_other_name AS harvest_other_name, vegetable_variant AS vegetable_variety,
           sku_category AS vegetable_category, source AS vegetable_in_house, new_code, ingest_seq
    FROM sku_master
    WHERE sku_code IS NOT NULL AND sku_variant_name IS NOT NULL AND sku_name IS NOT NULL
      AND sku_other_name IS NOT NULL AND sku_category IS NOT NULL
), k AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY harvest_code, harvest_variant_name ORDER BY ingest_seq) AS rn FROM r)
    WHERE rn = 1
)
SELECT 'passed' AS outcome, *, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime FROM k
UNION ALL
SELECT 'error' AS outcome, *, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime FROM k
WHERE harvest_code IS NULL OR harvest_variant_name IS NULL OR harvest_name IS NULL OR harvest_other_name IS NULL
   OR vegetable_variety IS NULL OR vegetable_category IS NULL OR vegetable_in_house IS NULL OR new_code IS NULL
   OR ingest_seq IS NULL
