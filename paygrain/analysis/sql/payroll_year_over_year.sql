WITH releases AS (
    SELECT district_id, pay_year, count(*) AS employees, coalesce(sum(gross_pay), 0)::DECIMAL(22, 2) AS total_pay
    FROM listed_employees GROUP BY ALL
)
SELECT r.*, r.employees - p.employees AS headcount_change, (r.total_pay - p.total_pay)::DECIMAL(22, 2) AS pay_change,
       if(p.total_pay > 0, 100 * pay_change / p.total_pay, NULL) AS pay_change_pct
FROM releases r LEFT JOIN releases p ON p.district_id = r.district_id AND p.pay_year = r.pay_year - 1
