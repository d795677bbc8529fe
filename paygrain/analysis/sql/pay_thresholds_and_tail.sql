SELECT count(if(cents < 500000, 1, NULL)) AS under_5k, count(if(cents < 2500000, 1, NULL)) AS under_25k,
       count(if(cents >= 10000000, 1, NULL)) AS over_100k, count(if(cents > 16500000, 1, NULL)) AS above_cap,
       max(gross_pay) AS max_pay, median(cents) / 100 AS median_pay, round(median_pay)::BIGINT AS median_dollars
FROM released_people
