SELECT pay_year, primary_role, count(*) AS employees, count(*) FILTER (n_roles > 1) AS multi_role,
       sum(gross_pay)::DECIMAL(22, 2) AS total_pay, max(gross_pay) AS max_pay
FROM listed_primaries GROUP BY ALL
