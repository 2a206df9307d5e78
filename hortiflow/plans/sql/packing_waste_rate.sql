-- Monthly packing yield and waste per greenhouse from passed intake rows.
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
)
SELECT gh_actual, date_trunc('month', tanggal_panen)::DATE AS month, count(*) AS intake_rows,
       sum(bruto_kg) AS bruto_kg, sum(netto_kg) AS netto_kg, sum(waste_tangkai) AS waste_tangkai_kg,
       sum(waste_buah_busuk) AS waste_buah_busuk_kg,
       1 - CASE WHEN sum(bruto_kg) != 0 THEN sum(netto_kg) / sum(bruto_kg) END AS loss_rate
FROM f WHERE duplicate_flag = 0 AND gh_actual IS NOT NULL AND tanggal_panen IS NOT NULL
GROUP BY 1, 2
