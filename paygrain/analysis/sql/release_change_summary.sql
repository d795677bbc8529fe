WITH new_rows AS (
    SELECT district_id, pay_year, positions, gross_pay FROM latest_files JOIN file_records USING (file_id)
), old_rows AS (
    SELECT district_id, pay_year, positions, gross_pay
    FROM listed_employees SEMI JOIN latest_files USING (district_id, pay_year)
)
SELECT district_id, pay_year, count(*) FILTER (sign = 1) AS rows_gained, count(*) FILTER (sign = -1) AS rows_lost,
       rows_gained - rows_lost AS headcount_change, coalesce(sum(sign * gross_pay), 0)::DECIMAL(22, 2) AS pay_change
FROM (SELECT *, 1 AS sign FROM (FROM new_rows EXCEPT ALL FROM old_rows)
      UNION ALL
      SELECT *, -1 FROM (FROM old_rows EXCEPT ALL FROM new_rows))
GROUP BY district_id, pay_year
