WITH RECURSIVE edges AS (
    SELECT one, other FROM held_together WHERE holders >= 2
), spread AS (
    SELECT DISTINCT role_base, role_base AS label, true AS changed FROM held_roles
    UNION ALL
    SELECT s.role_base, least(s.label, min(n.label)), min(n.label) < s.label
    FROM spread s JOIN edges ON one = s.role_base JOIN spread n ON n.role_base = other
    GROUP BY s.role_base, s.label QUALIFY bool_or(min(n.label) < s.label) OVER ()
)
SELECT role_base, component, count(*) OVER (PARTITION BY component) AS component_size,
       (SELECT count(*) FROM edges WHERE one = role_base) AS links
FROM (SELECT role_base, min(label) AS component FROM spread GROUP BY role_base)
