-- Unit master: null ids rejected; complete rows repeated on all seven columns pass and are reported again.
WITH u AS (
    SELECT *, count(*) OVER (PARTITION BY unit_id, unit_name_yes, unit_name_plural_yes, unit_name_conv,
                                          unit_name_plural_conv, based_conv, rate_conv) AS n
    FROM unit_master
)
SELECT CASE WHEN unit_id IS NULL THEN 'error' ELSE 'passed' END AS outcome,
       unit_id, unit_name_yes, unit_name_plural_yes, unit_name_conv, unit_name_plural_conv, based_conv, rate_conv,
       TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime,
       CASE WHEN unit_id IS NULL THEN 'Missing Required Fields' END AS error_type,
       CASE WHEN unit_id IS NULL THEN 'One or more required fields are missing.' END AS error_description,
       CASE WHEN unit_id IS NULL THEN 1 END AS flagging,
       CASE WHEN unit_id IS NULL THEN 1 END AS unit_id_na
FROM u
UNION ALL
SELECT 'error', unit_id, unit_name_yes, unit_name_plural_yes, unit_name_conv, unit_name_plural_conv, based_conv, rate_conv,
       TIMESTAMP '2025-12-31 18:00:00', 'Duplicate Column', 'Duplicate records based on the specified columns.', 2, NULL
FROM u
WHERE n > 1 AND unit_id IS NOT NULL AND unit_name_yes IS NOT NULL AND unit_name_plural_yes IS NOT NULL
  AND unit_name_conv IS NOT NULL AND unit_name_plural_conv IS NOT NULL AND based_conv IS NOT NULL AND rate_conv IS NOT NULL
