SELECT row_number() OVER w AS rn, 100 * rn / count(*) OVER () AS pct_employees,
       100 * sum(cents) OVER w / nullif(sum(cents) OVER (), 0) AS pct_payroll
FROM released_people WINDOW w AS (ORDER BY cents DESC NULLS LAST, employee_id)
