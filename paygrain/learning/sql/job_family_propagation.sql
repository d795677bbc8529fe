WITH RECURSIVE spread AS (
    SELECT DISTINCT role_base, job_family, 0 AS step FROM held_roles LEFT JOIN role_families USING (role_base)
    UNION ALL
    SELECT s.role_base, coalesce(s.job_family, winner), s.step + 1
    FROM spread s
    LEFT JOIN (SELECT one, first(job_family ORDER BY weight DESC, job_family) AS winner
               FROM (SELECT one, job_family, sum(holders) AS weight FROM held_together JOIN spread ON role_base = other
                     WHERE job_family IS NOT NULL GROUP BY ALL)
               GROUP BY one) ON one = s.role_base
    QUALIFY bool_or(s.job_family IS NULL AND winner IS NOT NULL) OVER ()
)
SELECT role_base, max(s.job_family) AS job_family, min(step) FILTER (s.job_family IS NOT NULL) AS hops
FROM spread s GROUP BY role_base
