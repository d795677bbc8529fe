WITH by_row AS (
    SELECT district_id, pay_year, count(*) FILTER (NOT malformed) AS employees, bool_or(malformed) AS unparsed,
           bool_or(NOT malformed AND gross_pay IS NULL) AS unpaid
    FROM listed_rows GROUP BY ALL
), by_role AS (
    SELECT district_id, pay_year, sum(n)::BIGINT AS n, max(lengths) > 1 AS clash, bool_or(blank) AS blank,
           bool_or(implausible) AS implausible, max(suffixes) > 1 AS suffixes
    FROM (SELECT district_id, pay_year, employee_id, count(*) AS n, count(DISTINCT contract_days) AS lengths,
                 bool_or(role_base = '') AS blank, bool_or(contract_days < 150 OR contract_days > 300) AS implausible,
                 count(role_suffix) AS suffixes
          FROM listed_roles GROUP BY ALL)
    GROUP BY ALL
)
SELECT district_id, pay_year, employees, coalesce(n, 0) AS role_rows,
       concat_ws(',', if(unparsed, 'pay_parses', NULL), if(unpaid, 'pay_not_null', NULL),
                 if(role_rows <= employees, 'roles_exceed_employees', NULL), if(clash, 'contract_days_agree', NULL),
                 if(blank, 'role_base_not_blank', NULL), if(implausible, 'contract_days_range', NULL),
                 if(suffixes, 'one_suffix_line', NULL)) AS failed_checks,
       failed_checks = '' AS published, if(published, employees, 0) AS exported_employees
FROM by_row LEFT JOIN by_role USING (district_id, pay_year)
