-- Kilograms and weighings per trimmed harvester name per day, from valid distinct entries.
WITH e AS (SELECT DISTINCT ON (ingest_seq) * FROM daily_inbound),
r AS (
    SELECT regexp_replace(harvester_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS harvester_name,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
           gh_name, bruto_kg
    FROM e
)
SELECT harvester_name, date, count(*) AS weighings, sum(bruto_kg) AS bruto_kg, count(DISTINCT gh_name) AS greenhouses
FROM r WHERE date IS NOT NULL AND harvester_name IS NOT NULL AND bruto_kg IS NOT NULL AND NOT isnan(bruto_kg) AND bruto_kg > 0
GROUP BY 1, 2
