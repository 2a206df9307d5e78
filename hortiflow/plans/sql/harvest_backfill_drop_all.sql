-- Yearly backfill (2024) dropping every copy of a repeated weighing; outcome only.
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
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY date, batch_id, gh_name, bruto_kg) AS n
                   FROM c WHERE year(date) = 2024 AND batch_id IS NOT NULL) WHERE n = 1
), t AS (
    SELECT date, batch_id, gh_name, sum(bruto_kg) AS bruto_kg, arg_min_null(harvest_variant_name, ingest_seq) AS harvest_variant_name
    FROM d GROUP BY date, batch_id, gh_name
)
SELECT CASE WHEN EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = t.gh_name)
             AND EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = t.harvest_variant_name)
             AND EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = t.batch_id) THEN 'passed' ELSE 'error' END AS outcome,
       date, batch_id, gh_name, bruto_kg, harvest_variant_name, TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime
FROM t
