WITH amounts AS (
    SELECT least(cents, 16500000) AS cents FROM released_people WHERE cents IS NOT NULL
), bins AS (
    SELECT unnest(range(70))::INT AS bin, min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
           if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS width
    FROM amounts HAVING count(*) > 0
)
SELECT bin, (low + bin * width / 70) / 100 AS lo, (low + (bin + 1) * width / 70) / 100 AS hi,
       (SELECT count(*) FROM amounts
        WHERE (cents - low) * 70 >= bin * width AND ((cents - low) * 70 < (bin + 1) * width OR bin = 69)) AS employees
FROM bins
