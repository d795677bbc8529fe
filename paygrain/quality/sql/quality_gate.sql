SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed
FROM (SELECT 'pay_not_null' AS check_name, count(*) - count(gross_pay) AS violations FROM released_employees
      UNION ALL SELECT 'row_count', if(count(*) = 4238, 0, 1) FROM released_employees
      UNION ALL SELECT 'roles_exceed_employees', if(count(*) > (SELECT count(*) FROM released_employees), 0, 1)
                FROM released_roles
      UNION ALL SELECT unnest(['one_primary_role', 'contract_days_agree', 'one_suffix_line']),
                       unnest([count(*) FILTER (firsts > 1), count(*) FILTER (clash), count(*) FILTER (suffixes > 1)])
                FROM (SELECT count(*) FILTER (role_seq = 1) AS firsts, min(contract_days) < max(contract_days) AS clash,
                             count(*) FILTER (role_suffix = '-0') AS suffixes
                      FROM released_roles GROUP BY employee_id)
      UNION ALL SELECT 'role_base_not_blank', count(*) FILTER (role_base = '') FROM released_roles
      UNION ALL SELECT 'contract_days_range', count(*) FILTER (contract_days < 150 OR contract_days > 300)
                FROM released_roles
      UNION ALL SELECT 'no_name_columns', count(*) FILTER (len(name_labels) > 0) FROM csv_headers)
