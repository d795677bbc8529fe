SELECT district_id, coalesce(n, 0) AS employees, stated_headcount, employees - stated_headcount AS difference,
       CASE WHEN district_name IS NULL THEN 'unregistered' WHEN stated_headcount IS NULL THEN 'not_stated'
            WHEN difference = 0 THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT district_id, count(*) AS n FROM released_employees GROUP BY ALL) FULL JOIN districts USING (district_id)
