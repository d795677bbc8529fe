SELECT if(grouping(r.role_base) = 1, 'all', 'role') AS scope, coalesce(r.role_base, '') AS role_base,
       count(*) AS points,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT role_base, contract_days AS x, gross_pay::DOUBLE AS y FROM paid_roles) r
WHERE r.role_base IS NOT NULL AND x BETWEEN 150 AND 300 AND y IS NOT NULL GROUP BY ROLLUP (r.role_base)
