WITH cells AS (
    SELECT district_id, pay_year, primary_role, count(*) AS n, median(cents) AS level
    FROM listed_primaries WHERE cents > 0 GROUP BY ALL
)
SELECT primary_role, c.pay_year, count(*) AS districts, sum(c.n)::BIGINT AS employees,
       median(c.level / p.level) AS median_growth
FROM cells c JOIN cells p USING (district_id, primary_role) WHERE p.pay_year = c.pay_year - 1 GROUP BY ALL
