WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY employee_id) AS n FROM released_roles
), medians AS (
    SELECT role_text, (trunc(median(cents))::BIGINT * 0.01)::DECIMAL(12, 2) AS middle FROM paid_roles GROUP BY role_text
)
SELECT count(*) AS employees, sum(gross_pay)::DECIMAL(22, 2) AS total_payroll,
       (trunc(median(cents))::BIGINT * 0.01)::DECIMAL(12, 2) AS median_pay, max(gross_pay) AS max_pay,
       count(contract_days) AS with_days,
       (SELECT count(*) FROM released_roles) AS role_rows,
       (SELECT count(DISTINCT role_text) FROM released_roles) AS distinct_roles,
       (SELECT count(DISTINCT employee_id) FROM sized WHERE n > 1) AS multi,
       100 * (SELECT count(DISTINCT employee_id) FROM sized WHERE n > 1) / nullif(count(*), 0) AS multi_pct,
       (SELECT count(*) FROM sized WHERE role_suffix = '-0') AS suffix_roles,
       (SELECT count(DISTINCT employee_id) FROM sized WHERE role_suffix = '-0') AS suffix_employees,
       (SELECT count(DISTINCT employee_id) FROM sized WHERE role_suffix = '-0' AND n > 1) AS suffix_multi,
       (SELECT middle FROM medians WHERE role_text = 'TEACHER') AS teacher_median,
       (SELECT middle FROM medians WHERE role_text = 'TEACHER-0') AS suffix_teacher_median
FROM released_people
