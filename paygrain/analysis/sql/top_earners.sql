SELECT employee_id, positions,
       (SELECT max(contract_days) FROM listed_roles r WHERE r.employee_id = e.employee_id) AS contract_days, gross_pay
FROM listed_employees e WHERE employee_id <= 10
