SELECT (row_number() OVER (ORDER BY sum(cents) DESC NULLS LAST, role_base NULLS LAST))::INT AS place, role_base AS role,
       count(*) AS employees, sum(gross_pay)::DECIMAL(22, 2) AS total_pay,
       100 * sum(cents) / (SELECT nullif(sum(cents), 0) FROM released_people) AS pct_payroll
FROM paid_roles WHERE role_seq = 1 GROUP BY role_base QUALIFY place <= 12
