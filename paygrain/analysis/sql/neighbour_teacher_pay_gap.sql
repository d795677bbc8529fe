WITH staff AS (
    SELECT * FROM listed_employees LEFT JOIN districts USING (district_id)
    WHERE positions = 'TEACHER' AND cents IS NOT NULL
), own AS (
    SELECT district_id, pay_year, county_id, count(*) AS teachers, median(cents) / 100 AS median_pay
    FROM staff GROUP BY ALL
)
SELECT own.district_id, own.pay_year, teachers, median_pay, count(cents) AS neighbour_teachers,
       median(cents) / 100 AS neighbour_median, median_pay - neighbour_median AS gap
FROM own LEFT JOIN staff s ON s.county_id = own.county_id AND s.pay_year = own.pay_year
    AND s.district_id <> own.district_id
GROUP BY own.district_id, own.pay_year, teachers, median_pay
