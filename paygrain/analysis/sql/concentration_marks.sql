SELECT mark, rn, pct_payroll
FROM (SELECT *, unnest([25, 50]) AS mark
      FROM (SELECT row_number() OVER w AS rn, count(*) OVER () AS n,
                   100 * sum(cents) OVER w / nullif(sum(cents) OVER (), 0) AS pct_payroll
            FROM released_people WINDOW w AS (ORDER BY cents DESC NULLS LAST, employee_id)))
QUALIFY row_number() OVER (PARTITION BY mark ORDER BY abs(100 * rn - mark * n), rn) = 1
