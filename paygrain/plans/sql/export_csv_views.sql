SELECT employee_id, nullif(positions, '') AS positions, gross_pay, role_seq, nullif(role_text, '') AS role,
       nullif(role_base, '') AS role_base, r.contract_days, nullif(role_suffix, '') AS role_suffix
FROM released_employees LEFT JOIN released_roles r USING (employee_id)
