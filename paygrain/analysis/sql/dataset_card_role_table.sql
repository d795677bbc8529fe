SELECT (row_number() OVER (ORDER BY count(*) DESC, role_base NULLS LAST))::INT AS place, role_base,
       count(*) AS employees, round(median(cents) / 100)::BIGINT AS median_pay
FROM paid_roles WHERE role_suffix IS NULL GROUP BY role_base QUALIFY place <= 15
