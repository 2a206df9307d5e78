-- Open batch rows with every current crew of their greenhouse.
WITH w AS (
    SELECT ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           batch_number AS batch_id, gh_name, sku_name AS harvest_variant_name,
           CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg
    FROM daily_inbound
), c AS (
    SELECT * FROM w
    WHERE date IS NOT NULL AND gh_name IS NOT NULL AND harvest_variant_name IS NOT NULL AND bruto_kg IS NOT NULL
), d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, batch_id, gh_name, bruto_kg ORDER BY ingest_seq) AS rn
                   FROM c) WHERE rn = 1
), t AS (
    SELECT date, batch_id, gh_name, sum(bruto_kg) AS bruto_kg, arg_min_null(harvest_variant_name, ingest_seq) AS harvest_variant_name
    FROM d WHERE batch_id IS NOT NULL GROUP BY date, batch_id, gh_name
), hp AS (
    SELECT * FROM t
    WHERE EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = t.gh_name)
      AND EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = t.harvest_variant_name)
      AND EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = t.batch_id)
), gp AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY gh_code) AS code_rows FROM gh_construction)
    WHERE gh_code IS NULL OR code_rows = 1
), bp AS (
    SELECT * FROM (
        SELECT batch_id, gh_name, vegetable_variety,
               CASE WHEN regexp_full_match(batch_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_start_date AS DATE) END AS batch_start_date,
               CASE WHEN regexp_full_match(transplant_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(transplant_date AS DATE) END AS transplant_date,
               coalesce(CASE WHEN regexp_full_match(batch_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_end_date AS DATE) END, DATE '2099-12-31') AS batch_end_date,
               CAST(trunc(coalesce(CASE WHEN isnan(number_population) THEN NULL ELSE number_population END, 0)) AS BIGINT) AS original_population
        FROM batch_stage) b
    WHERE EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code IS NOT DISTINCT FROM b.gh_name)
      AND EXISTS (SELECT 1 FROM veg_master v WHERE v.vegetable_variant IS NOT DISTINCT FROM b.vegetable_variety)
), bu AS (
    SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY batch_id) AS n FROM (SELECT DISTINCT * FROM bp)) WHERE n = 1
), skp AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT sku_code AS harvest_code, sku_variant_name AS harvest_variant_name, vegetable_variant AS vegetable_variety,
               row_number() OVER (PARTITION BY sku_code, sku_variant_name ORDER BY ingest_seq) AS rn
        FROM sku_master
        WHERE sku_code IS NOT NULL AND sku_variant_name IS NOT NULL AND sku_name IS NOT NULL
          AND sku_other_name IS NOT NULL AND sku_category IS NOT NULL) WHERE rn = 1
), vp AS (
    SELECT * FROM veg_master WHERE vegetable_variant IS NOT NULL AND vegetable_category IS NOT NULL
), bht_rows AS (
    SELECT bp.batch_id, bp.gh_name, skp.vegetable_variety, bp.batch_start_date, bp.transplant_date, bp.batch_end_date,
           bp.original_population, vp.vegetable_subcategory, skp.harvest_variant_name AS hvn
    FROM bp LEFT JOIN skp ON bp.vegetable_variety = skp.vegetable_variety
            LEFT JOIN vp ON skp.vegetable_variety = vp.vegetable_variant
), bht AS (
    SELECT r.batch_id, r.gh_name, r.vegetable_variety, r.batch_start_date, r.transplant_date, r.batch_end_date,
           r.original_population, r.vegetable_subcategory, sum(hp.bruto_kg) AS bruto_kg
    FROM bht_rows r LEFT JOIN hp ON hp.gh_name = r.gh_name AND hp.harvest_variant_name = r.hvn
         AND hp.date BETWEEN r.transplant_date AND r.batch_end_date
    GROUP BY ALL
), sc AS (
    SELECT batch_id, gh_name, status,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END AS start_date,
           coalesce(CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(end_date AS DATE) END, DATE '2099-12-31') AS end_date,
           vegetable_variety, coalesce(actual_population, 0) AS actual_population, ingest_seq
    FROM gh_status
), sp AS (
    SELECT * FROM (
        SELECT sc.*, CASE WHEN batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
                           AND start_date IS NOT NULL AND status IS NOT NULL
                          THEN count(*) OVER (PARTITION BY batch_id, gh_name, vegetable_variety, start_date, status, actual_population) END AS n
        FROM sc) s
    WHERE coalesce(n, 1) <= 1 AND EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = s.batch_id)
), oj AS (
    SELECT sp.batch_id, sp.gh_name, sp.vegetable_variety, sp.status, sp.start_date, sp.end_date, sp.actual_population,
           sp.ingest_seq, bht.batch_start_date, bht.transplant_date, bht.batch_end_date, bht.original_population,
           bht.vegetable_subcategory, bht.bruto_kg
    FROM sp LEFT JOIN bht ON sp.batch_id IS NOT DISTINCT FROM bht.batch_id AND sp.gh_name IS NOT DISTINCT FROM bht.gh_name
         AND sp.vegetable_variety IS NOT DISTINCT FROM bht.vegetable_variety
    WHERE sp.end_date = DATE '2099-12-31' AND sp.gh_name IS NOT NULL AND sp.batch_id IS NOT NULL
), ro AS (
    SELECT gh_name, batch_id, coalesce(sum(bruto_kg), 0) AS bruto_kg,
           first(actual_population ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, actual_population DESC) FILTER (WHERE actual_population IS NOT NULL) AS actual_population,
           first(vegetable_subcategory ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, vegetable_subcategory DESC) FILTER (WHERE vegetable_subcategory IS NOT NULL) AS vegetable_subcategory,
           first(status ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, status DESC) FILTER (WHERE status IS NOT NULL) AS status,
           first(batch_start_date ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, batch_start_date DESC) FILTER (WHERE batch_start_date IS NOT NULL) AS batch_start_date,
           first(start_date ORDER BY start_date DESC NULLS LAST, ingest_seq DESC) FILTER (WHERE start_date IS NOT NULL) AS start_date,
           first(end_date ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, end_date DESC) FILTER (WHERE end_date IS NOT NULL) AS end_date,
           first(original_population ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, original_population DESC) FILTER (WHERE original_population IS NOT NULL) AS original_population,
           first(vegetable_variety ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, vegetable_variety DESC) FILTER (WHERE vegetable_variety IS NOT NULL) AS vegetable_variety,
           first(transplant_date ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, transplant_date DESC) FILTER (WHERE transplant_date IS NOT NULL) AS transplant_date,
           first(batch_end_date ORDER BY start_date DESC NULLS LAST, ingest_seq DESC, batch_end_date DESC) FILTER (WHERE batch_end_date IS NOT NULL) AS batch_end_date
    FROM oj GROUP BY gh_name, batch_id
), gva AS (
    SELECT ro.*, gp.nama_gh AS gh_long_name, gp.phase_breakdown, gp.area_sqm, gp.gable AS no_of_gables, gp.tandon_netsuite,
           gp.tank_assign, gp.holes_or_polybag AS no_of_polybags,
           CAST(sum(coalesce(ro.original_population, 0)) OVER (PARTITION BY ro.gh_name) AS BIGINT) AS total_population
    FROM ro LEFT JOIN gp ON ro.gh_name = gp.gh_code
), gv AS (
    SELECT *, CASE WHEN total_population != 0 THEN area_sqm / total_population * original_population END AS variety_sqm FROM gva
), cc AS (
    SELECT DISTINCT gh_name, pic_1 AS farmer_name, agronomist, block_leader FROM crew_history
    WHERE end_date_helper IS NULL OR end_date_helper = DATE '2099-12-30'
)
SELECT gv.gh_name, gv.batch_id, gv.variety_sqm,
       CASE WHEN cc.farmer_name IS NULL OR cc.farmer_name = 'nan' THEN 'N/A' ELSE cc.farmer_name END AS pic,
       cc.agronomist, cc.block_leader
FROM gv LEFT JOIN cc ON gv.gh_name = cc.gh_name
