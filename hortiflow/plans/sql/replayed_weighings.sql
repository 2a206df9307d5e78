-- Entries received more than once.
SELECT ingest_seq, count(*) AS copies,
       count(DISTINCT (date, batch_number, gh_name, sku_name, harvester_name, CAST(bruto_kg AS VARCHAR), input_time)) = 1 AS identical,
       min(input_time) AS first_input_time
FROM daily_inbound GROUP BY ingest_seq HAVING count(*) >= 2
