SELECT contract_days, role_base, count(*) AS employees, median(cents) / 100 AS median_pay,
       median_pay / nullif(contract_days, 0) AS per_day,
       coalesce(starts_with(role_base, 'GUIDANCE'), false) AS is_guidance
FROM paid_roles WHERE contract_days IS NOT NULL GROUP BY contract_days, role_base
