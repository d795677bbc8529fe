SELECT (row_number() OVER (ORDER BY count(*) DESC, positions))::INT AS place, positions, count(*) AS employees,
       round(median(cents) / 100)::BIGINT AS median_pay
FROM listed_employees WHERE n_roles > 1 GROUP BY positions QUALIFY place <= 15
