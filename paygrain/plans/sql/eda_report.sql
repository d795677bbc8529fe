WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY cents DESC NULLS LAST) AS rn, count(*) OVER () AS n FROM released_people
)
SELECT count(*) AS employees, (SELECT count(*) FROM released_roles) AS role_rows,
       quantile_cont(cents, 0.25) / 100 AS p25_pay, median(cents) / 100 AS median_pay,
       100 * sum(cents) FILTER (rn <= (SELECT rn FROM ranked ORDER BY abs(4 * rn - n), rn LIMIT 1))
           / nullif(sum(cents), 0) AS top_quarter_pct,
       100 * (SELECT sum(cents) FROM paid_roles WHERE role_seq = 1 AND role_base = 'TEACHER')
           / nullif(sum(cents), 0) AS teacher_pct,
       median(cents) FILTER (sole_teacher) / 100 AS sole_teacher_median,
       median(cents) FILTER (n_roles = 1) / 100 AS one_role_median,
       median(cents) FILTER (n_roles = 3) / 100 AS three_role_median,
       (SELECT max(rate) FROM (SELECT median(cents) / 100 / contract_days AS rate FROM paid_roles
                               WHERE contract_days > 0 GROUP BY nullif(role_base, ''), contract_days)) AS top_day_rate
FROM ranked
