SELECT r.*,
       len(string_split(header, ',')) - (SELECT count(*) FROM column_docs d
                                         WHERE d.resource_name = r.resource_name AND description <> ''
                                           AND list_contains(string_split(header, ','), field_name)) AS undocumented
FROM (SELECT 'employees' AS resource_name, count(*) AS row_count,
             'employee_id,positions,contract_days,gross_pay' AS header, sum(gross_pay)::DECIMAL(22, 2) AS total_pay
      FROM released_employees
      UNION ALL
      SELECT 'roles', count(*), 'employee_id,role_seq,role,role_base,contract_days,role_suffix', NULL
      FROM released_roles) r
