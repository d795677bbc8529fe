WITH people AS (
    SELECT employee_id, district_id IS NULL AS orphan, e.contract_days IS DISTINCT FROM r.days AS days_differ,
           coalesce([regexp_replace(p, '^\p{Zs}+|\p{Zs}+$', '', 'g') FOR p IN string_split(positions, ';')], [])
               AS pieces,
           pieces <> coalesce(texts, []) OR coalesce(places, []) <> range(1, len(pieces) + 1) AS roles_differ,
           coalesce(len(texts), 0) AS role_rows
    FROM released_employees e
    FULL JOIN (SELECT employee_id, list(coalesce(role_text, '') ORDER BY role_seq) AS texts,
                      list(role_seq ORDER BY role_seq) AS places, max(contract_days) AS days
               FROM released_roles GROUP BY ALL) r USING (employee_id)
)
SELECT employee_id, 'orphan_roles' AS problem, NULL::BIGINT AS listed_roles, role_rows FROM people WHERE orphan
UNION ALL SELECT employee_id, 'roles_differ', len(pieces), role_rows FROM people WHERE NOT orphan AND roles_differ
UNION ALL SELECT employee_id, 'days_differ', len(pieces), role_rows FROM people WHERE NOT orphan AND days_differ
