-- Master refresh counts: each load's passed and error rows, later key checks against earlier passed rows.
WITH vp AS (SELECT * FROM veg_master WHERE vegetable_variant IS NOT NULL AND vegetable_category IS NOT NULL),
sk AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_code, sku_variant_name ORDER BY ingest_seq) AS rn FROM sku_master
        WHERE sku_code IS NOT NULL AND sku_variant_name IS NOT NULL AND sku_name IS NOT NULL
          AND sku_other_name IS NOT NULL AND sku_category IS NOT NULL) WHERE rn = 1
), gc AS (SELECT *, CASE WHEN gh_code IS NOT NULL THEN count(*) OVER (PARTITION BY gh_code) END AS n FROM gh_construction),
gp AS (SELECT * FROM gc WHERE coalesce(n, 0) <= 1),
b AS (
    SELECT batch_id,
           EXISTS (SELECT 1 FROM gp WHERE gp.gh_code IS NOT DISTINCT FROM s.gh_name) AND
           EXISTS (SELECT 1 FROM vp WHERE vp.vegetable_variant IS NOT DISTINCT FROM s.vegetable_variety) AS ok
    FROM batch_stage s
), bp AS (SELECT batch_id FROM b WHERE ok),
st AS (
    SELECT batch_id,
           CASE WHEN batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL
                 AND (CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END) IS NOT NULL
                 AND status IS NOT NULL
                THEN count(*) OVER (PARTITION BY batch_id, gh_name, vegetable_variety,
                     CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(start_date AS DATE) END,
                     status, coalesce(actual_population, 0)) END AS n
    FROM gh_status
), w AS (
    SELECT ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           batch_number AS batch_id, gh_name, sku_name AS harvest_variant_name,
           CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg
    FROM daily_inbound
), d AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, batch_id, gh_name, bruto_kg ORDER BY ingest_seq) AS rn
                   FROM w WHERE date IS NOT NULL AND gh_name IS NOT NULL AND harvest_variant_name IS NOT NULL
                     AND bruto_kg IS NOT NULL) WHERE rn = 1
), t AS (
    SELECT date, batch_id, gh_name, arg_min_null(harvest_variant_name, ingest_seq) AS hvn
    FROM d WHERE batch_id IS NOT NULL GROUP BY date, batch_id, gh_name
), h AS (
    SELECT EXISTS (SELECT 1 FROM gp WHERE gp.gh_code = t.gh_name)
           AND EXISTS (SELECT 1 FROM sk WHERE sk.sku_variant_name = t.hvn)
           AND EXISTS (SELECT 1 FROM bp WHERE bp.batch_id = t.batch_id) AS ok
    FROM t
)
SELECT 'variety_master_load' AS load, 'passed' AS outcome, (SELECT count(*) FROM vp) AS rows
UNION ALL SELECT 'variety_master_load', 'error', (SELECT count(*) FROM veg_master) - (SELECT count(*) FROM vp)
UNION ALL SELECT 'sku_master_load', 'passed', (SELECT count(*) FROM sk)
UNION ALL SELECT 'sku_master_load', 'error', (SELECT count(*) FROM sk WHERE vegetable_variant IS NULL OR source IS NULL OR new_code IS NULL)
UNION ALL SELECT 'greenhouse_master_load', 'passed', (SELECT count(*) FROM gp)
UNION ALL SELECT 'greenhouse_master_load', 'error',
    (SELECT count(*) FROM gc WHERE n > 1 OR gh_code IS NULL)
  + (SELECT count(*) FROM gc WHERE starts_with(gh_code, ' ') OR ends_with(gh_code, ' ') OR regexp_matches(gh_code, '\s{2,}'))
UNION ALL SELECT 'batch_master_load', 'passed', (SELECT count(*) FROM b WHERE ok)
UNION ALL SELECT 'batch_master_load', 'error', (SELECT count(*) FROM b WHERE NOT ok)
UNION ALL SELECT 'crew_history_load', 'passed', (SELECT count(*) FROM crew_history WHERE gh_name IS NOT NULL)
UNION ALL SELECT 'crew_history_load', 'error', (SELECT count(*) FROM crew_history WHERE gh_name IS NULL OR pic_1 IS NULL
    OR block_leader IS NULL OR agronomist IS NULL OR hand_over_date IS NULL OR end_date_helper IS NULL)
UNION ALL SELECT 'status_load', 'passed', (SELECT count(*) FROM st WHERE coalesce(n, 1) <= 1 AND batch_id IN (SELECT batch_id FROM bp))
UNION ALL SELECT 'status_load', 'error', (SELECT count(*) FROM st WHERE NOT (coalesce(n, 1) <= 1 AND coalesce(batch_id IN (SELECT batch_id FROM bp), false)))
UNION ALL SELECT 'harvest_daily_upsert', 'passed', (SELECT count(*) FROM h WHERE ok)
UNION ALL SELECT 'harvest_daily_upsert', 'error', (SELECT count(*) FROM h WHERE NOT ok)
