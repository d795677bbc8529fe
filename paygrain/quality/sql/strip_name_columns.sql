SELECT file_id, record_no, (row_number() OVER (PARTITION BY file_id, record_no ORDER BY i))::INT AS column_no,
       header[i] AS header_text, fields[i] AS field_text
FROM (SELECT *, unnest(range(1, len(labels) + 1)) AS i
      FROM judged_files f JOIN file_records USING (file_id) WHERE len(name_labels) > 0 AND NOT f.broken)
WHERE NOT list_contains(name_labels, labels[i])
