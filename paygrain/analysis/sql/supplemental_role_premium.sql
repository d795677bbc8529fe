WITH people AS (
    SELECT * FROM released_people WHERE cents IS NOT NULL AND primary_role IS NOT NULL
), extras AS (
    SELECT * FROM people JOIN held_roles USING (employee_id) WHERE role_base <> primary_role
), baselines AS (
    SELECT primary_role, count(*) AS n, median(cents) / 100 AS baseline_median
    FROM people ANTI JOIN extras USING (employee_id) GROUP BY ALL
)
SELECT h.*, coalesce(n, 0) AS baseline_employees, baseline_median, holder_median - baseline_median AS premium
FROM (SELECT primary_role, role_base AS extra_role, count(*) AS holders, median(cents) / 100 AS holder_median
      FROM extras GROUP BY ALL) h
LEFT JOIN baselines USING (primary_role)
