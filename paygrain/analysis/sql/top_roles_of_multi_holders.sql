SELECT (row_number() OVER (ORDER BY count(*) DESC, role_base NULLS LAST))::INT AS place, role_base,
       count(*) AS employees
FROM (SELECT role_base FROM released_roles QUALIFY count(*) OVER (PARTITION BY employee_id) >= 3)
GROUP BY role_base QUALIFY place <= 6
