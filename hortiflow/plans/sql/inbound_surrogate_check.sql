-- Raw weighings against staging keys and a surrogate key; a row can be an error twice.
WITH r AS (
    SELECT d.*, d.sku_name || '_' || d.gh_name || '_' || d.batch_number || '_' || d.date AS surrogate_key,
           EXISTS (SELECT 1 FROM batch_stage b WHERE b.batch_id = d.batch_number) AS batch_ok,
           EXISTS (SELECT 1 FROM gh_construction g WHERE g.nama_gh = d.gh_name) AS gh_ok,
           EXISTS (SELECT 1 FROM sku_master s WHERE s.sku_variant_name = d.sku_name) AS sku_ok
    FROM daily_inbound d
), k AS (
    SELECT r.*, CASE WHEN surrogate_key IS NULL THEN true
                     ELSE count(*) OVER (PARTITION BY surrogate_key) > 1 END AS key_bad
    FROM r
)
SELECT 'passed' AS outcome, ingest_seq, date, batch_number, gh_name, sku_name, harvester_name, bruto_kg, input_time, surrogate_key
FROM k WHERE batch_ok AND gh_ok AND sku_ok AND NOT key_bad
UNION ALL
SELECT 'error', ingest_seq, date, batch_number, gh_name, sku_name, harvester_name, bruto_kg, input_time, surrogate_key
FROM k WHERE NOT (batch_ok AND gh_ok AND sku_ok)
UNION ALL
SELECT 'error', ingest_seq, date, batch_number, gh_name, sku_name, harvester_name, bruto_kg, input_time, surrogate_key
FROM k WHERE key_bad
