SELECT role_base, count(*) AS role_rows, count(DISTINCT employee_id) AS holders,
       count(*) FILTER (role_seq = 1) AS primary_rows, count(role_suffix) AS suffix_rows,
       count(DISTINCT role) AS variants,
       count(DISTINCT district_id) AS districts, min(contract_days) AS min_days, max(contract_days) AS max_days
FROM listed_roles GROUP BY role_base
