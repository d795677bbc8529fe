WITH amounts AS (
    SELECT cents FROM released_people WHERE sole_teacher AND cents IS NOT NULL
), bins AS (
    SELECT unnest(range(55))::INT AS bin, min(cents) - if(min(cents) = max(cents), 50, 0) AS low,
           if(min(cents) = max(cents), 100, max(cents) - min(cents)) AS width
    FROM amounts HAVING count(*) > 0
)
SELECT bin, (low + bin * width / 55) / 100 AS lo, (low + (bin + 1) * width / 55) / 100 AS hi,
       (SELECT count(*) FROM amounts
        WHERE (cents - low) * 55 >= bin * width AND ((cents - low) * 55 < (bin + 1) * width OR bin = 54)) AS employees
FROM bins
