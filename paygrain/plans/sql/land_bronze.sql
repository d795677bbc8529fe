SELECT file_id, record_no, district_id, pay_year, position_text, gross_text
FROM judged_files f JOIN file_records USING (file_id)
WHERE NOT f.broken AND len(name_labels) = 0 AND list_has_all(labels, ['position', 'gross'])
