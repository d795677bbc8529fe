WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY role_base) AS holders
    FROM (SELECT DISTINCT employee_id, role_base FROM listed_roles WHERE role_base <> '')
)
SELECT *, together::DOUBLE * (SELECT count(DISTINCT employee_id) FROM held) / holders_a / holders_b AS lift
FROM (SELECT a.role_base AS role_a, b.role_base AS role_b, count(*) AS together,
             a.holders AS holders_a, b.holders AS holders_b
      FROM held a JOIN held b ON a.employee_id = b.employee_id AND a.role_base < b.role_base GROUP BY ALL)
