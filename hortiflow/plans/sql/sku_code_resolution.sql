-- Each SKU code's final code along its replacement chain (recursive walk, cycle-aware).
WITH nodes AS (SELECT DISTINCT sku_code AS code FROM sku_master WHERE sku_code IS NOT NULL),
fn AS (SELECT sku_code AS code, arg_min_null(new_code, ingest_seq) AS nxt FROM sku_master WHERE sku_code IS NOT NULL GROUP BY 1),
succ AS (SELECT fn.code, fn.nxt FROM fn JOIN nodes n ON fn.nxt = n.code WHERE fn.nxt != fn.code),
walk AS (
    SELECT * FROM (
        WITH RECURSIVE w(start, cur, hops) AS (
            SELECT code, code, 0 FROM nodes
            UNION ALL
            SELECT w.start, s.nxt, w.hops + 1 FROM w JOIN succ s ON w.cur = s.code
            WHERE w.hops <= (SELECT count(*) FROM nodes)
        ) SELECT * FROM w)
), last AS (
    SELECT start, max(hops) AS hops, arg_max(cur, hops) AS final_code FROM walk GROUP BY start
)
SELECT start AS sku_code,
       CASE WHEN hops <= (SELECT count(*) FROM nodes) THEN final_code END AS final_code,
       CASE WHEN hops <= (SELECT count(*) FROM nodes) THEN CAST(hops AS INT) END AS hops,
       hops > (SELECT count(*) FROM nodes) AS in_cycle
FROM last
