SELECT employee_id, district_id, primary_role, gross_pay, q1 / 100 AS p25, q3 / 100 AS p75,
       if(cents < q1, 'low', 'high') AS side
FROM released_people
JOIN (SELECT primary_role, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3
      FROM released_people GROUP BY primary_role HAVING count(cents) >= 20) USING (primary_role)
WHERE cents < q1 - 3 * (q3 - q1) OR cents > q3 + 3 * (q3 - q1)
