WITH RECURSIVE amounts AS (
    SELECT pay_year, least(cents, 16500000) AS cents FROM listed_employees WHERE cents IS NOT NULL
), thresholds AS (
    SELECT DISTINCT pay_year, 0 AS step, 2500000::DOUBLE AS cut FROM amounts
    UNION ALL
    SELECT pay_year, step + 1, (avg(cents) FILTER (cents < cut) + avg(cents) FILTER (cents >= cut)) / 2 AS moved
    FROM thresholds JOIN amounts USING (pay_year) GROUP BY pay_year, step, cut HAVING moved <> cut
)
SELECT pay_year, cut / 100 AS threshold, count(*) FILTER (cents < cut) AS low_employees,
       count(*) FILTER (cents >= cut) AS high_employees, avg(cents) FILTER (cents < cut) / 100 AS low_mean,
       avg(cents) FILTER (cents >= cut) / 100 AS high_mean
FROM (SELECT pay_year, arg_max(cut, step) AS cut FROM thresholds GROUP BY pay_year) JOIN amounts USING (pay_year)
GROUP BY pay_year, cut
