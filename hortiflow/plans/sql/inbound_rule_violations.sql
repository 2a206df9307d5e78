-- One row per raw weighing and rule it breaks.
WITH f AS (
    SELECT d.*,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.gh_code = d.gh_name) AS gh_found,
           EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = d.sku_name) AS sku_found,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = d.batch_number) AS batch_found,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS d
    FROM daily_inbound d
), r AS (
    SELECT f.*, unnest(list_filter([
        CASE WHEN d IS NULL THEN 'bad_date' END,
        CASE WHEN bruto_kg IS NULL OR isnan(bruto_kg) THEN 'missing_weight' END,
        CASE WHEN bruto_kg < 0 THEN 'negative_weight' END,
        CASE WHEN batch_number IS NULL THEN 'missing_batch' END,
        CASE WHEN batch_number IS NOT NULL AND NOT batch_found THEN 'unknown_batch' END,
        CASE WHEN NOT gh_found THEN 'unknown_gh' END,
        CASE WHEN NOT sku_found THEN 'unknown_sku' END], lambda x: x IS NOT NULL)) AS rule
    FROM f
)
SELECT ingest_seq, rule, date, batch_number, gh_name, sku_name, bruto_kg FROM r
