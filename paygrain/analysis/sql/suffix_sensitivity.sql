SELECT role_base, count(*) FILTER (NOT plain) AS suffix_rows, count(*) FILTER (plain) AS plain_rows,
       avg(cents) / 100 AS mean_all, avg(cents) FILTER (plain) / 100 AS mean_plain, median(cents) / 100 AS median_all,
       median(cents) FILTER (plain) / 100 AS median_plain, median(cents) FILTER (NOT plain) / 100 AS median_suffix
FROM (SELECT *, role_suffix IS DISTINCT FROM '-0' AS plain FROM paid_roles)
WHERE role_base IS NOT NULL AND cents IS NOT NULL GROUP BY role_base HAVING suffix_rows > 0
