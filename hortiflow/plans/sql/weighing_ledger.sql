-- Every weighing once, numbered by greenhouse, date and entry, with what the daily load did with it.
WITH e AS (
    SELECT DISTINCT ON (ingest_seq) ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           batch_number, gh_name, sku_name, CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg
    FROM daily_inbound
), c AS (
    SELECT *, date IS NULL OR gh_name IS NULL OR sku_name IS NULL OR bruto_kg IS NULL AS incomplete FROM e
), r AS (
    SELECT *, row_number() OVER (PARTITION BY incomplete, date, batch_number, gh_name, bruto_kg ORDER BY ingest_seq) AS copy FROM c
), f AS (
    SELECT *, first_value(sku_name) OVER (PARTITION BY incomplete OR copy > 1, date, batch_number, gh_name ORDER BY ingest_seq) AS total_name FROM r
), g AS (
    SELECT *, CASE WHEN incomplete THEN 'incomplete' WHEN copy > 1 THEN 'repeated' WHEN batch_number IS NULL THEN 'no_batch'
                   WHEN gh_name IN (SELECT gh_code FROM gh_construction WHERE gh_code IS NOT NULL)
                    AND total_name IN (SELECT sku_variant_name FROM sku_master WHERE sku_variant_name IS NOT NULL)
                    AND batch_number IN (SELECT batch_id FROM batch_stage WHERE batch_id IS NOT NULL) THEN 'counted'
                   ELSE 'rejected' END AS fate
    FROM f
)
SELECT row_number() OVER line AS line_no, gh_name, date, ingest_seq, batch_number, sku_name, bruto_kg, fate,
       round(coalesce(sum(CASE WHEN fate = 'counted' THEN bruto_kg END) OVER line, 0), 3) AS running_kg
FROM g
WINDOW line AS (ORDER BY gh_name NULLS FIRST, date NULLS FIRST, ingest_seq NULLS FIRST ROWS UNBOUNDED PRECEDING)
