SELECT check_name, employee_id, district_id, n
FROM (SELECT 'pay_not_null' AS check_name, employee_id, 1::BIGINT AS n FROM released_employees WHERE gross_pay IS NULL
      UNION ALL SELECT 'one_primary_role', employee_id, count(*) AS n FROM released_roles
                WHERE role_seq = 1 GROUP BY employee_id HAVING n > 1
      UNION ALL SELECT 'contract_days_agree', employee_id, count(DISTINCT contract_days) AS n FROM released_roles
                GROUP BY employee_id HAVING n > 1
      UNION ALL SELECT 'role_base_not_blank', employee_id, count(*) FROM released_roles
                WHERE role_base = '' GROUP BY employee_id
      UNION ALL SELECT 'contract_days_range', employee_id, count(*) FROM released_roles
                WHERE contract_days < 150 OR contract_days > 300 GROUP BY employee_id
      UNION ALL SELECT 'one_suffix_line', employee_id, count(*) AS n FROM released_roles
                WHERE role_suffix = '-0' GROUP BY employee_id HAVING n > 1)
LEFT JOIN released_employees USING (employee_id)
