SELECT file_id, district_id, pay_year, deliveries, status, records, if(status = 'sound', total_pay, NULL) AS total_pay
FROM judged_files
