-- Entry lateness per greenhouse and month over distinct entries.
WITH e AS (SELECT DISTINCT ON (ingest_seq) * FROM daily_inbound),
r AS (
    SELECT gh_name, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS d,
           CAST(input_time AS DATE) AS entered
    FROM e
), l AS (SELECT gh_name, d, datediff('day', d, entered) AS lag FROM r WHERE d IS NOT NULL AND gh_name IS NOT NULL)
SELECT gh_name, date_trunc('month', d)::DATE AS month, count(*) AS weighings,
       count(*) FILTER (WHERE lag >= 1) AS late_1d, count(*) FILTER (WHERE lag >= 7) AS late_7d,
       count(*) FILTER (WHERE lag >= 30) AS late_30d, CAST(max(lag) AS INT) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS early
FROM l GROUP BY 1, 2
