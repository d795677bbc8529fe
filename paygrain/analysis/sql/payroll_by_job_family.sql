SELECT *, 100 * total_pay / nullif(sum(total_pay) OVER (PARTITION BY pay_year), 0) AS pct_payroll
FROM (SELECT e.pay_year, coalesce(f.job_family, 'unassigned') AS job_family, count(*) AS employees,
             count(DISTINCT r.role_base) AS distinct_roles, coalesce(sum(e.gross_pay), 0)::DECIMAL(22, 2) AS total_pay
      FROM listed_employees e
      LEFT JOIN listed_roles r ON r.employee_id = e.employee_id AND role_seq = 1
      LEFT JOIN role_families f ON f.role_base = r.role_base
      GROUP BY ALL)
