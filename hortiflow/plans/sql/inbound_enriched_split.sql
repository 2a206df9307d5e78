-- Cleaned weighings, the lowest-entry row per repeated weight, enriched and split valid / invalid.
WITH w AS (
    SELECT ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           batch_number AS batch_id, gh_name, sku_name AS harvest_variant_name, harvester_name,
           CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg
    FROM daily_inbound
), c AS (
    SELECT * FROM w WHERE date IS NOT NULL AND gh_name IS NOT NULL AND harvest_variant_name IS NOT NULL AND bruto_kg IS NOT NULL
), k AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, batch_id, gh_name, bruto_kg
                                               ORDER BY ingest_seq, harvest_variant_name NULLS FIRST, harvester_name NULLS FIRST) AS rn
                   FROM c) WHERE rn = 1
), gh AS (SELECT gh_code, min(nama_gh) AS gh_long_name FROM gh_construction WHERE gh_code IS NOT NULL GROUP BY gh_code),
sk AS (SELECT sku_variant_name, min(vegetable_variant) AS vegetable_variety FROM sku_master WHERE sku_variant_name IS NOT NULL GROUP BY sku_variant_name),
bt AS (SELECT batch_id AS b_id, min(CASE WHEN regexp_full_match(transplant_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transplant_date AS DATE) END) AS transplant_date
       FROM batch_stage WHERE batch_id IS NOT NULL GROUP BY batch_id)
SELECT CASE WHEN gh.gh_code IS NOT NULL AND sk.sku_variant_name IS NOT NULL AND bt.b_id IS NOT NULL THEN 'valid' ELSE 'invalid' END AS outcome,
       k.date, k.batch_id, k.gh_name, k.bruto_kg, k.harvest_variant_name, k.harvester_name,
       gh.gh_long_name, sk.vegetable_variety, bt.transplant_date
FROM k LEFT JOIN gh ON k.gh_name = gh.gh_code
       LEFT JOIN sk ON k.harvest_variant_name = sk.sku_variant_name
       LEFT JOIN bt ON k.batch_id = bt.b_id
