SELECT (row_number() OVER (ORDER BY count(*) DESC, role))::INT AS place, role, count(*) AS n
FROM listed_roles GROUP BY role QUALIFY place <= 15
