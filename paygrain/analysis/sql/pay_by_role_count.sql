SELECT n_roles, count(*) AS employees, median(cents) / 100 AS median_pay
FROM released_people WHERE n_roles IS NOT NULL GROUP BY n_roles
