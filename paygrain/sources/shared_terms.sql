WITH listed_rows AS (
    SELECT district_id, pay_year, gross_text,
           regexp_replace(nullif(position_text, ''), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS positions,
           regexp_replace(regexp_replace(gross_text, '^\p{Zs}+|\p{Zs}+$|[$,]', '', 'g'),
                          '^[[:space:]]+|[[:space:]]+$', '', 'g') AS digits,
           regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
           CASE WHEN is_number THEN try_cast(digits AS DECIMAL(12, 2)) END AS gross_pay,
           gross_pay IS NULL AND coalesce(gross_text, '') <> '' AS malformed
    FROM payroll_listing
), listed_employees AS (
    SELECT row_number() OVER (ORDER BY gross_pay DESC NULLS LAST, positions, district_id, pay_year) AS employee_id,
           district_id, pay_year, positions, gross_pay, (gross_pay * 100)::BIGINT AS cents,
           coalesce(len(string_split(positions, ';')), 0) AS n_roles
    FROM listed_rows WHERE NOT malformed
), listed_roles AS (
    SELECT * EXCLUDE (piece),
           regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS role,
           regexp_replace(regexp_replace(regexp_replace(role, ' \d\d\d$', ''), '-0$', ''), '\p{Zs}+$', '') AS role_base,
           CASE WHEN regexp_matches(role, ' \d\d\d$') THEN right(role, 3)::INT END AS contract_days,
           CASE WHEN ends_with(role, '-0') THEN '-0' END AS role_suffix
    FROM (SELECT *, unnest(string_split(positions, ';')) AS piece, unnest(range(1, n_roles + 1)) AS role_seq
          FROM listed_employees)
), listed_primaries AS (
    SELECT district_id, pay_year, role_base AS primary_role, n_roles, gross_pay, cents FROM listed_roles
    WHERE role_seq = 1
), delivered_files AS (
    SELECT file_id, district_id, pay_year, received_at, csv_text, count(*) AS deliveries FROM source_files GROUP BY ALL
), csv_lines AS (
    SELECT origin, owner_id, file_name, line_no,
           CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+')
                THEN [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                      FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)] END AS fields
    FROM (SELECT origin, owner_id, file_name, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
          FROM (SELECT *, [l FOR l IN string_split_regex(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') IF l <> '']
              AS lines
                FROM (SELECT 'source' AS origin, file_id AS owner_id, '' AS file_name, csv_text AS body
                      FROM delivered_files
                      UNION ALL
                      SELECT 'export', bundle_id, file_name, first_line FROM bundle_files
                      WHERE ends_with(file_name, '.csv'))))
), csv_headers AS (
    SELECT origin, owner_id, file_name, fields AS header,
           coalesce([lower(regexp_replace(coalesce(f, ''), '^[\pZ[:space:]\x85]+|[\pZ[:space:]\x85]+$', '', 'g'))
                     FOR f IN fields], []) AS labels,
           list_intersect(labels, ['first_name', 'last_name', 'full_name', 'first', 'last', 'name', 'employee_name'])
               AS name_labels
    FROM csv_lines WHERE line_no = 0
), file_records AS (
    SELECT owner_id AS file_id, line_no AS record_no, fields,
           len(fields) IS DISTINCT FROM len(labels) AS broken,
           fields[list_position(labels, 'position')] AS position_text,
           fields[list_position(labels, 'gross')] AS gross_text,
           regexp_replace(position_text, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS positions,
           try_cast(regexp_extract(regexp_replace(gross_text, '^\p{Zs}+|\p{Zs}+$|[$,]', '', 'g'),
                                   '^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$', 1)
                    AS DECIMAL(12, 2)) AS gross_pay
    FROM csv_lines JOIN csv_headers USING (origin, owner_id, file_name) WHERE origin = 'source' AND line_no > 0
), judged_files AS (
    SELECT f.file_id, district_id, pay_year, received_at, deliveries, header, labels, name_labels,
           coalesce(records, 0) AS records, coalesce(broken, false) AS broken, total_pay,
           CASE WHEN records IS NULL THEN 'empty'
                WHEN len(name_labels) > 0 THEN 'name_column'
                WHEN NOT list_has_all(labels, ['position', 'gross']) THEN 'missing_column'
                WHEN broken THEN 'broken_line'
                WHEN malformed THEN 'malformed_pay'
                ELSE 'sound' END AS status
    FROM delivered_files f
    LEFT JOIN csv_headers h ON h.origin = 'source' AND h.owner_id = f.file_id
    LEFT JOIN (SELECT file_id, count(*) AS records, bool_or(broken) AS broken,
                      sum(gross_pay)::DECIMAL(22, 2) AS total_pay,
                      bool_or(gross_text IS NOT NULL AND gross_pay IS NULL) AS malformed
               FROM file_records GROUP BY file_id) r ON r.file_id = f.file_id
), latest_files AS (
    SELECT * FROM judged_files WHERE status = 'sound'
    QUALIFY row_number() OVER (PARTITION BY district_id, pay_year ORDER BY received_at DESC, file_id DESC) = 1
), released_people AS (
    SELECT e.*, (gross_pay * 100)::BIGINT AS cents, n_roles, primary_role,
           n_roles = 1 AND any_role = 'TEACHER' AS sole_teacher
    FROM released_employees e
    LEFT JOIN (SELECT employee_id, count(*) AS n_roles, min(role_base) FILTER (role_seq = 1) AS primary_role,
                      min(role_text) AS any_role
               FROM released_roles GROUP BY employee_id) USING (employee_id)
), paid_roles AS (
    SELECT r.*, gross_pay, cents FROM released_roles r JOIN released_people USING (employee_id)
), held_roles AS (
    SELECT DISTINCT employee_id, role_base FROM released_roles WHERE role_base <> ''
), held_together AS (
    SELECT a.role_base AS one, b.role_base AS other, count(*) AS holders
    FROM held_roles a JOIN held_roles b ON a.employee_id = b.employee_id AND a.role_base <> b.role_base
    GROUP BY ALL
)
