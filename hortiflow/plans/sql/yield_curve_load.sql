-- Yield curve copied with a load stamp; NaN as null.
SELECT days_from_transplant,
       CASE WHEN isnan(gh_yield) THEN NULL ELSE gh_yield END AS gh_yield,
       CASE WHEN isnan(cumulative_yield) THEN NULL ELSE cumulative_yield END AS cumulative_yield,
       TIMESTAMP '2025-12-31 18:00:00' AS loading_datetime
FROM yield_curve
