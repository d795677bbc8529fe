WITH cells AS (
    SELECT 'employee_id' AS column_name, employee_id::DOUBLE AS x FROM listed_employees
    UNION ALL SELECT 'contract_days', max(contract_days) FROM listed_roles GROUP BY employee_id
    UNION ALL SELECT 'gross_pay', gross_pay FROM listed_employees
    UNION ALL SELECT unnest(['employee_id', 'contract_days', 'gross_pay']), NULL
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM cells GROUP BY column_name
