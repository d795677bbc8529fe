SELECT district_id, pay_year,
       (row_number() OVER (PARTITION BY district_id, pay_year ORDER BY sum(cents) DESC NULLS LAST, primary_role))::INT
           AS place,
       primary_role, count(*) AS employees, sum(gross_pay)::DECIMAL(22, 2) AS total_pay,
       100 * sum(cents) / nullif(payroll, 0) AS pct_payroll
FROM listed_primaries
JOIN (SELECT district_id, pay_year, sum(cents) AS payroll FROM listed_employees GROUP BY ALL)
    USING (district_id, pay_year)
GROUP BY district_id, pay_year, primary_role, payroll QUALIFY place <= 12
