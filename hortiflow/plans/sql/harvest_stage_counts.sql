-- Rows surviving each step of the daily load.
WITH w AS (
    SELECT ingest_seq, input_time,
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
), k AS (
    SELECT t.*,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = t.gh_name) AS gh_ok,
           EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = t.harvest_variant_name) AS variant_ok,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = t.batch_id) AS batch_ok
    FROM t
)
SELECT 'input' AS stage, (SELECT count(*) FROM daily_inbound) AS rows
UNION ALL SELECT 'after_nulls', (SELECT count(*) FROM c)
UNION ALL SELECT 'after_dedupe', (SELECT count(*) FROM d)
UNION ALL SELECT 'after_rollup', (SELECT count(*) FROM k)
UNION ALL SELECT 'passed', (SELECT count(*) FROM k WHERE gh_ok AND variant_ok AND batch_ok)
UNION ALL SELECT 'error', (SELECT count(*) FROM k WHERE NOT (gh_ok AND variant_ok AND batch_ok))
UNION ALL SELECT 'bad_gh', (SELECT count(*) FROM k WHERE NOT gh_ok)
UNION ALL SELECT 'bad_variant', (SELECT count(*) FROM k WHERE NOT variant_ok)
UNION ALL SELECT 'bad_batch', (SELECT count(*) FROM k WHERE NOT batch_ok)
