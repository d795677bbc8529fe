SELECT district_id, pay_year, row_number() OVER (PARTITION BY district_id, pay_year ORDER BY e.employee_id)
    AS employee_id,
       positions, n_roles,
       (SELECT max(contract_days) FROM listed_roles r WHERE r.employee_id = e.employee_id) AS contract_days, gross_pay
FROM listed_employees e
