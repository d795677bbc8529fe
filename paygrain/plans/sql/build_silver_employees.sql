SELECT employee_id, positions, gross_pay FROM listed_employees
