SELECT primary_role, if(gross_pay < 25000, 'supplemental', 'full_time') AS population, count(*) AS employees,
       count(*) FILTER (n_roles > 1) AS multi_role, sum(gross_pay)::DECIMAL(22, 2) AS total_pay,
       median(cents) / 100 AS median_pay, 100 * count(*) / sum(count(*)) OVER (PARTITION BY primary_role) AS pct_of_role
FROM listed_primaries WHERE cents IS NOT NULL GROUP BY primary_role, population
