-- Material master: rows missing id, name or unit are tagged errors; all others pass.
SELECT CASE WHEN material_id IS NULL OR material_name IS NULL OR unit IS NULL THEN 'error' ELSE 'passed' END AS outcome,
       material_id, category_1, category_2, material_name, unit, cek,
       TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime,
       CASE WHEN material_id IS NULL OR material_name IS NULL OR unit IS NULL THEN 'Missing Required Fields' END AS error_type,
       CASE WHEN material_id IS NULL OR material_name IS NULL OR unit IS NULL THEN 'One or more required fields are missing.' END AS error_description,
       CASE WHEN material_id IS NULL OR material_name IS NULL OR unit IS NULL THEN 1 END AS flagging,
       CASE WHEN material_id IS NULL OR material_name IS NULL OR unit IS NULL THEN (material_id IS NULL)::INT END AS material_id_na
FROM material_master
