SELECT primary_role, count(*) AS employees, quantile_cont(cents, 0.25) / 100 AS p25,
       quantile_cont(cents, 0.5) / 100 AS p50,
       quantile_cont(cents, 0.75) / 100 AS p75, quantile_cont(cents, 0.99) / 100 AS p99, max(gross_pay) AS max_pay,
       if(p50 > 0, p99 / p50, NULL) AS tail_ratio
FROM listed_primaries WHERE cents IS NOT NULL GROUP BY primary_role
