SELECT pay_year, primary_role, gross_pay, count(*) AS employees,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY pay_year, primary_role) AS pct_of_role
FROM listed_primaries WHERE gross_pay IS NOT NULL GROUP BY pay_year, primary_role, gross_pay
QUALIFY employees >= 5 AND pct_of_role >= 5
