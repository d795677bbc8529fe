WITH resources AS (
    SELECT bundle_id, unnest(range(1, len(listed) + 1))::INT AS resource_no, unnest(listed) AS resource
    FROM (SELECT bundle_id, json_extract(if(json_valid(manifest_json), manifest_json, '{}'), '$.resources[*]') AS listed
          FROM bundle_manifests)
), headers AS (
    SELECT bundle_id, file_name AS path, regexp_extract_all(line, ',("(?:[^"]|"")*"|[^",]*)', 1) AS cells
    FROM (SELECT *, ',' || regexp_replace(first_line, '^\x{FEFF}|\r?\n$', '', 'g') AS line FROM bundle_files)
    WHERE line <> ',' AND regexp_full_match(line, '(,("([^"]|"")*"|[^",]*))+')
), header_columns AS (
    SELECT r.bundle_id, resource_no, unnest(range(1, len(cells) + 1))::INT AS field_no, path,
           unnest([if(c[1] = '"', replace(c[2:-2], '""', '"'), c) FOR c IN cells]) AS field_name,
           json_extract(resource, '$.schema.fields[*]') AS declared
    FROM resources r JOIN headers h ON r.bundle_id = h.bundle_id AND json_extract_string(resource, '$.path') = path
)
SELECT bundle_id, resource_no, field_no, path, c.field_name,
       coalesce(nullif(d.description, ''), json_extract_string(old_field, '$.description'), '') AS description,
       old_field IS NULL AS added
FROM (SELECT *, [f FOR f IN declared IF json_extract_string(f, '$.name') = field_name][1] AS old_field
      FROM header_columns) c
LEFT JOIN column_docs d ON d.resource_name || '.csv' = path AND d.field_name = c.field_name
