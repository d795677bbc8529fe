WITH ranked AS (
    SELECT district_id, pay_year, cents, row_number() OVER w AS rn, sum(cents) OVER w AS running,
           count(*) OVER (PARTITION BY district_id, pay_year) AS n
    FROM listed_employees WHERE cents IS NOT NULL WINDOW w AS (PARTITION BY district_id, pay_year ORDER BY employee_id)
)
SELECT district_id, pay_year, count(*) AS employees,
       if(sum(cents) > 0, 100 * first(running ORDER BY abs(4 * rn - n), rn) / sum(cents), NULL) AS top_25_pct,
       if(sum(cents) > 0, 100 * first(running ORDER BY abs(2 * rn - n), rn) / sum(cents), NULL) AS top_50_pct,
       if(sum(cents) > 0, sum(running - rn * cents) / count(*) / sum(cents), NULL) AS gini
FROM ranked GROUP BY district_id, pay_year
