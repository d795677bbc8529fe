SELECT employee_id, role_seq, role_text AS role, role_base, contract_days, role_suffix, gross_pay FROM paid_roles
