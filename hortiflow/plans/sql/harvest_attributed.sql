-- Weighings attributed to the batches growing their variety in their greenhouse that day,
-- totalled, one SKU per total weight, checked with reasons.
WITH w AS (
    SELECT ingest_seq,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           gh_name, sku_name, CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg
    FROM daily_inbound WHERE sku_name IS NOT NULL
), v AS (
    SELECT w.*, s.vegetable_variant AS variety FROM w LEFT JOIN sku_master s ON s.sku_variant_name = w.sku_name
), b AS (
    SELECT batch_id, gh_name AS b_gh, vegetable_variety AS b_variety,
           CASE WHEN regexp_full_match(batch_start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_start_date AS DATE) END AS b_start,
           coalesce(CASE WHEN regexp_full_match(batch_end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(batch_end_date AS DATE) END, DATE '2099-12-31') AS b_end
    FROM batch_stage
), j AS (
    SELECT v.*, b.batch_id FROM v LEFT JOIN b
      ON v.gh_name = b.b_gh AND v.variety = b.b_variety AND v.date BETWEEN b.b_start AND b.b_end
), o AS (
    SELECT date, batch_id, gh_name, sku_name, bruto_kg, min(variety) AS variety FROM j
    GROUP BY date, batch_id, gh_name, sku_name, bruto_kg
), s1 AS (
    SELECT date, gh_name, sku_name, batch_id, variety, sum(bruto_kg) AS bruto_kg FROM o
    GROUP BY date, gh_name, sku_name, batch_id, variety
), n AS (
    SELECT * FROM s1 WHERE date IS NOT NULL AND gh_name IS NOT NULL AND sku_name IS NOT NULL AND bruto_kg IS NOT NULL
), p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, batch_id, gh_name, round(bruto_kg, 6)
                                               ORDER BY sku_name, variety NULLS FIRST, bruto_kg) AS rn FROM n) WHERE rn = 1
), k AS (
    SELECT p.*,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = p.gh_name) AS gh_ok,
           EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = p.sku_name) AS variant_ok,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = p.batch_id) AS batch_ok
    FROM p
)
SELECT CASE WHEN gh_ok AND variant_ok AND batch_ok AND batch_id IS NOT NULL THEN 'passed' ELSE 'error' END AS outcome,
       date, batch_id, gh_name, sku_name AS harvest_variant_name, variety AS vegetable_variety, bruto_kg,
       TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime,
       CASE WHEN gh_ok AND variant_ok AND batch_ok AND batch_id IS NOT NULL THEN NULL ELSE
            (CASE WHEN gh_ok THEN '' ELSE 'Invalid GH code; ' END)
         || (CASE WHEN variant_ok THEN '' ELSE 'Invalid harvest variant name; ' END)
         || (CASE WHEN batch_ok THEN '' ELSE 'Invalid batch ID; ' END)
         || (CASE WHEN batch_id IS NULL THEN 'Missing batch_id; ' ELSE '' END) END AS error_reason
FROM k
