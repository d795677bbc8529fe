SELECT district_id, pay_year, file_id, make_timestamp(epoch_us(f.received_at)) AS received_at, records AS employees,
       total_pay, (trunc(median((gross_pay * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(12, 2) AS median_pay,
       max(gross_pay) AS max_pay
FROM latest_files f JOIN file_records USING (file_id) GROUP BY ALL
