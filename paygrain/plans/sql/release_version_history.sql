WITH contents AS (
    SELECT district_id, pay_year, file_id, received_at, records,
           list({'positions': positions, 'pay': gross_pay} ORDER BY positions, gross_pay) AS content
    FROM judged_files JOIN file_records USING (file_id) WHERE status = 'sound' GROUP BY ALL
), changes AS (
    SELECT * FROM contents
    QUALIFY content IS DISTINCT FROM lag(content)
        OVER (PARTITION BY district_id, pay_year ORDER BY received_at, file_id)
)
SELECT district_id, pay_year, (row_number() OVER w)::INT AS version_no, file_id, records AS employees,
       make_timestamp(epoch_us(received_at)) AS valid_from,
       make_timestamp(epoch_us(lead(received_at) OVER w)) AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY district_id, pay_year ORDER BY received_at, file_id)
