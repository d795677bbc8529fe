SELECT employee_id, primary_role, gross_pay, count(*) OVER (PARTITION BY primary_role) AS peers,
       rank() OVER (PARTITION BY primary_role ORDER BY cents DESC) AS pay_rank,
       100 * cume_dist() OVER (PARTITION BY primary_role ORDER BY cents) AS pct_at_or_below
FROM released_people WHERE cents IS NOT NULL AND primary_role IS NOT NULL
