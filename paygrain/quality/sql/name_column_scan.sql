SELECT origin, owner_id, file_name, unnest(name_labels) AS label FROM csv_headers
