-- Non-positive weighings and weighings above ten times the SKU's median positive weight.
WITH e AS (SELECT DISTINCT ON (ingest_seq) * FROM daily_inbound
           WHERE sku_name IS NOT NULL AND bruto_kg IS NOT NULL AND NOT isnan(bruto_kg)),
m AS (SELECT sku_name, median(bruto_kg) AS median_kg FROM e WHERE bruto_kg > 0 GROUP BY sku_name),
j AS (SELECT e.ingest_seq, e.sku_name, e.gh_name, e.bruto_kg, m.median_kg FROM e LEFT JOIN m ON e.sku_name = m.sku_name)
SELECT *, CASE WHEN bruto_kg <= 0 THEN 'non_positive' ELSE 'over_10x_median' END AS reason
FROM j WHERE bruto_kg <= 0 OR bruto_kg > 10 * median_kg
