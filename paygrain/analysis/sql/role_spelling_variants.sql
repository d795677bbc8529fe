SELECT role_base, role_rows, first_value(role_base) OVER w AS usual_base, first_value(role_rows) OVER w AS usual_rows
FROM (SELECT role_base, count(*) AS role_rows, regexp_replace(lower(role_base), '[^\pL\pN]', '', 'g') AS letters
      FROM listed_roles GROUP BY role_base)
WHERE letters <> ''
WINDOW w AS (PARTITION BY letters ORDER BY role_rows DESC, role_base)
QUALIFY role_base <> usual_base
