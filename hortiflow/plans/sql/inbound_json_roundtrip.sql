-- Every weighing comes back from its JSON Lines export; NaN weights come back as null.
SELECT ingest_seq, date, batch_number, gh_name, sku_name, harvester_name,
       CASE WHEN isnan(bruto_kg) THEN NULL ELSE bruto_kg END AS bruto_kg, input_time
FROM daily_inbound
