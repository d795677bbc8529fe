WITH people AS (
    SELECT district_id, pay_year, employee_id, count(DISTINCT contract_days) > 1 AS clash,
           count(role_suffix) > 1 AS suffixes, count(*) FILTER (role_base = '') AS blanks,
           count(*) FILTER (contract_days < 150 OR contract_days > 300) AS implausible
    FROM listed_roles GROUP BY ALL
)
SELECT r.*, count(*) FILTER (clash) AS days_conflicts, count(*) FILTER (suffixes) AS several_suffixes,
       coalesce(sum(blanks), 0)::BIGINT AS blank_bases, coalesce(sum(implausible), 0)::BIGINT AS days_out_of_range
FROM (SELECT district_id, pay_year, count(*) AS row_count, count(*) FILTER (malformed) AS malformed_pay,
             count(*) FILTER (NOT malformed AND gross_pay IS NULL) AS null_pay
      FROM listed_rows GROUP BY ALL) r
LEFT JOIN people USING (district_id, pay_year) GROUP BY ALL
