SELECT count(*) AS employees, sum(gross_pay)::DECIMAL(22, 2) AS total_payroll,
       (trunc(median(cents))::BIGINT * 0.01)::DECIMAL(12, 2) AS median_pay, max(gross_pay) AS max_pay
FROM listed_employees
