SELECT district_id, pay_year, positions, gross_pay, count(*) FILTER (side = 'old') AS old_count,
       count(*) FILTER (side = 'new') AS new_count, new_count - old_count AS delta
FROM (SELECT district_id, pay_year, positions, gross_pay, 'new' AS side
      FROM latest_files JOIN file_records USING (file_id)
      UNION ALL
      SELECT district_id, pay_year, positions, gross_pay, 'old'
      FROM listed_employees SEMI JOIN latest_files USING (district_id, pay_year))
GROUP BY district_id, pay_year, positions, gross_pay HAVING delta <> 0
