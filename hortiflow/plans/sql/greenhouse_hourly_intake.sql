-- Weighings, good kilograms and bad weights per greenhouse and hour of entry.
WITH e AS (SELECT DISTINCT ON (ingest_seq) * FROM daily_inbound WHERE gh_name IS NOT NULL)
SELECT gh_name, date_trunc('hour', input_time) AS window_start, count(*) AS weighings,
       sum(CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END) AS bruto_kg,
       count(*) FILTER (WHERE bruto_kg IS NULL OR isnan(bruto_kg) OR bruto_kg <= 0) AS bad_weights
FROM e GROUP BY 1, 2
