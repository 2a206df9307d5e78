-- Open crew combinations per greenhouse.
SELECT DISTINCT gh_name, pic_1 AS farmer_name, agronomist, block_leader, DATE '2099-12-30' AS end_date
FROM crew_history
WHERE end_date_helper IS NULL OR end_date_helper = DATE '2099-12-30'
