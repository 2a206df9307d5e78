-- Packing intake load: repeats rejected; each fault adds one error row.
WITH sk AS (
    SELECT * FROM (
        SELECT sku_name AS harvest_name, row_number() OVER (PARTITION BY sku_code, sku_variant_name ORDER BY ingest_seq) AS rn
        FROM sku_master
        WHERE sku_code IS NOT NULL AND sku_variant_name IS NOT NULL AND sku_name IS NOT NULL
          AND sku_other_name IS NOT NULL AND sku_category IS NOT NULL) WHERE rn = 1
), gp AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY gh_code) AS code_rows FROM gh_construction)
    WHERE gh_code IS NULL OR code_rows = 1
), f AS (
    SELECT p.*,
           (count(*) OVER (PARTITION BY tanggal_proses, gh_actual, tanggal_panen, bruto_kg, netto_kg) > 1)::INT AS duplicate_flag,
           CASE WHEN tanggal_proses IS NOT NULL THEN count(tanggal_panen) OVER (PARTITION BY tanggal_proses) END AS harvest_name_count,
           EXISTS (SELECT 1 FROM sk WHERE sk.harvest_name IS NOT DISTINCT FROM p.harvest_name_final) AS sku_ok,
           EXISTS (SELECT 1 FROM gp WHERE gp.gh_code IS NOT DISTINCT FROM p.gh_actual) AS gh_ok
    FROM packing_house p
), e AS (
    SELECT 'passed' AS outcome, * FROM f WHERE duplicate_flag = 0
    UNION ALL SELECT 'error', * FROM f WHERE tanggal_proses IS NULL OR tanggal_panen IS NULL OR gh_actual IS NULL OR bruto_kg IS NULL
    UNION ALL SELECT 'error', * FROM f WHERE duplicate_flag = 1
    UNION ALL SELECT 'error', * FROM f WHERE NOT sku_ok
    UNION ALL SELECT 'error', * FROM f WHERE NOT gh_ok
)
SELECT outcome, tanggal_proses, tanggal_panen, gh_actual, harvest_variant_name, harvest_name_final, bruto_kg, netto_kg,
       waste_tangkai, waste_buah_busuk, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime, duplicate_flag,
       CASE WHEN outcome = 'error' THEN 'PK_CHECK_FAILURE' END AS error_type,
       CASE WHEN outcome = 'error' THEN 'Duplicate primary key or missing required field(s).' END AS error_description,
       CASE WHEN outcome = 'error' THEN 1 END AS flagging,
       CASE WHEN outcome = 'error' THEN CASE WHEN tanggal_panen IS NULL THEN 'True' ELSE 'False' END END AS tanggal_panen_na,
       CASE WHEN outcome = 'error' THEN CASE WHEN harvest_name_final IS NULL THEN 'True' ELSE 'False' END END AS harvest_name_final_na,
       CASE WHEN outcome = 'error' THEN (bruto_kg IS NULL)::DOUBLE END AS bruto_kg_na,
       CASE WHEN outcome = 'error' THEN (netto_kg IS NULL)::DOUBLE END AS netto_kg_na,
       CASE WHEN outcome = 'error' THEN (waste_tangkai IS NULL)::DOUBLE END AS waste_tangkai_na,
       CASE WHEN outcome = 'error' THEN (waste_buah_busuk IS NULL)::DOUBLE END AS waste_buah_busuk_na,
       CASE WHEN outcome = 'error' THEN harvest_name_count END AS harvest_name_count
FROM e
