SELECT district_id, pay_year, count(*) AS employees, count(*) FILTER (same_roles = 1) AS unique_by_positions,
       count(*) FILTER (same_row = 1) AS unique_by_positions_and_pay,
       100 * unique_by_positions / employees AS pct_unique
FROM (SELECT *, count(*) OVER (PARTITION BY district_id, pay_year, positions) AS same_roles,
             count(*) OVER (PARTITION BY district_id, pay_year, positions, gross_pay) AS same_row
      FROM listed_employees)
GROUP BY district_id, pay_year
