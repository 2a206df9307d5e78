-- Variety master: rows missing variant or category are tagged errors; all others pass.
SELECT CASE WHEN vegetable_variant IS NULL OR vegetable_category IS NULL THEN 'error' ELSE 'passed' END AS outcome,
       vegetable_variant, vegetable_subcategory, vegetable_category, days_to_panen, ingest_seq,
       TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime,
       CASE WHEN vegetable_variant IS NULL OR vegetable_category IS NULL THEN 'Missing Required Fields' END AS error_type,
       CASE WHEN vegetable_variant IS NULL OR vegetable_category IS NULL THEN 'One or more required fields are missing.' END AS error_description,
       CASE WHEN vegetable_variant IS NULL OR vegetable_category IS NULL THEN 1 END AS flagging,
       CASE WHEN vegetable_variant IS NULL OR vegetable_category IS NULL THEN (vegetable_variant IS NULL)::INT END AS vegetable_variant_na
FROM veg_master
