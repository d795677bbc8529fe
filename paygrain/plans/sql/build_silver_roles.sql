SELECT employee_id, role_seq, role, role_base, contract_days, role_suffix FROM listed_roles
