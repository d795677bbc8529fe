SELECT district_id, pay_year,
       row_number() OVER (PARTITION BY district_id, pay_year ORDER BY gross_pay DESC NULLS LAST, positions)
           AS employee_id,
       positions, gross_pay, file_id
FROM (SELECT district_id, pay_year, positions, gross_pay, file_id FROM latest_files JOIN file_records USING (file_id)
      UNION ALL
      SELECT district_id, pay_year, positions, gross_pay, NULL
      FROM listed_employees ANTI JOIN latest_files USING (district_id, pay_year))
