WITH people AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY gross_pay DESC NULLS LAST, positions)
        AS employee_id,
           [regexp_replace(p, '^\p{Zs}+|\p{Zs}+$', '', 'g') FOR p IN string_split(positions, ';')] AS pieces, gross_pay
    FROM judged_files JOIN file_records USING (file_id) WHERE status = 'sound'
)
SELECT file_id, employee_id, role_seq, role,
       regexp_replace(regexp_replace(regexp_replace(role, ' \d\d\d$', ''), '-0$', ''), '\p{Zs}+$', '') AS role_base,
       CASE WHEN regexp_matches(role, ' \d\d\d$') THEN right(role, 3)::INT END AS contract_days,
       CASE WHEN ends_with(role, '-0') THEN '-0' END AS role_suffix, gross_pay
FROM (SELECT *, unnest(pieces) AS role, unnest(range(1, len(pieces) + 1)) AS role_seq FROM people)
