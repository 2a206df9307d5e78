-- Status keys held by two or more staging rows.
SELECT batch_id, gh_name, vegetable_variety, start_date, status, coalesce(actual_population, 0) AS actual_population,
       count(*) AS pk_count
FROM gh_status
WHERE batch_id IS NOT NULL AND gh_name IS NOT NULL AND vegetable_variety IS NOT NULL AND start_date IS NOT NULL
  AND status IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
