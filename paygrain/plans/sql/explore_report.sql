SELECT (row_number() OVER (ORDER BY count(*) DESC, role_base))::INT AS place, role_base, count(*) AS employees,
       round(median(cents) / 100)::BIGINT AS median_pay,
       (SELECT count(*) FROM listed_employees) AS all_employees,
       (SELECT round(sum(gross_pay))::BIGINT FROM listed_employees) AS total_payroll,
       (SELECT round(median(cents) / 100)::BIGINT FROM listed_employees) AS overall_median,
       (SELECT max(gross_pay) FROM listed_employees) AS max_pay
FROM listed_roles WHERE role_suffix IS NULL GROUP BY role_base QUALIFY place <= 20
