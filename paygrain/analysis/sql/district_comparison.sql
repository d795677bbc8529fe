SELECT district_id, pay_year, district_name, employees, total_payroll, median_pay, max_pay,
       coalesce(variety, 0) AS distinct_roles, multi_pct,
       if(median_pay IS NULL, NULL, rank() OVER (PARTITION BY pay_year ORDER BY median_pay DESC NULLS LAST))
           AS median_rank
FROM (SELECT district_id, pay_year, count(*) AS employees, sum(gross_pay)::DECIMAL(22, 2) AS total_payroll,
             (trunc(median(cents))::BIGINT * 0.01)::DECIMAL(12, 2) AS median_pay, max(gross_pay) AS max_pay,
             100 * count(*) FILTER (n_roles > 1) / count(*) AS multi_pct
      FROM listed_employees GROUP BY ALL)
LEFT JOIN (SELECT district_id, pay_year, count(DISTINCT role) AS variety FROM listed_roles GROUP BY ALL)
    USING (district_id, pay_year)
LEFT JOIN districts USING (district_id)
