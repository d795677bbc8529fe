WITH manifests AS (
    SELECT bundle_id, district_id, if(json_valid(manifest_json), manifest_json, '{}') AS body,
           coalesce(json_type(body, '$.resources') = 'ARRAY', false) AS readable
    FROM bundle_manifests
)
SELECT bundle_id, district_id, readable,
       len([f FOR f IN json_extract(body, '$.resources[*].schema.fields[*]')
            IF coalesce(json_extract_string(f, '$.description'), '') = '']) AS undocumented_fields,
       len([name FOR name IN coalesce(names, [])
            IF NOT list_contains(json_extract_string(body, '$.resources[*].path'), name)]) AS stray_files,
       coalesce(leaks, 0) AS leaking_files,
       readable AND undocumented_fields + stray_files + leaking_files = 0 AS passed
FROM manifests
LEFT JOIN (SELECT bundle_id, list(file_name) AS names FROM bundle_files
           WHERE file_name <> 'dataset-metadata.json' GROUP BY ALL) USING (bundle_id)
LEFT JOIN (SELECT owner_id AS bundle_id, count(*) AS leaks FROM csv_headers
           WHERE origin = 'export' AND len(name_labels) > 0 GROUP BY ALL) USING (bundle_id)
