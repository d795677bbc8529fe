SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::TIMESTAMP AS week_start, pay_year, count(*) AS files,
       count(*) FILTER (status = 'sound') AS sound_files, sum(if(status = 'sound', records, 0))::BIGINT AS sound_records
FROM judged_files GROUP BY ALL
