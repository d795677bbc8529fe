SELECT resource_name, ordinal, field_name,
       if(field_name IN ('positions', 'role', 'role_base', 'role_suffix'), 'string', 'numeric') AS field_type,
       coalesce(d.description, '') AS description, coalesce(d.description, '') <> '' AS documented, non_null
FROM (SELECT 'employees' AS resource_name, unnest([1, 2, 3, 4]) AS ordinal,
             unnest(['employee_id', 'positions', 'contract_days', 'gross_pay']) AS field_name,
             unnest([count(employee_id), count(positions), count(contract_days), count(gross_pay)]) AS non_null
      FROM released_employees
      UNION ALL
      SELECT 'roles', unnest([1, 2, 3, 4, 5, 6]),
             unnest(['employee_id', 'role_seq', 'role', 'role_base', 'contract_days', 'role_suffix']),
             unnest([count(employee_id), count(role_seq), count(role_text), count(role_base), count(contract_days),
                     count(role_suffix)])
      FROM released_roles)
LEFT JOIN column_docs d USING (resource_name, field_name)
