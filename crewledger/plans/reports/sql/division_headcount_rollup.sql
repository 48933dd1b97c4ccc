-- uses: employees
SELECT
    CASE grouping(division, department_id) WHEN 0 THEN 'department' WHEN 1 THEN 'division' ELSE 'firm' END AS level,
    division,
    department_id,
    count(*) AS headcount,
    count(*) FILTER (employee_type = 'FULL-TIME') AS full_time,
    count(*) FILTER (employee_type = 'CONTRACTOR') AS contractors,
    count(*) FILTER (employee_type = 'INTERN') AS interns,
    headcount - full_time - contractors - interns AS other
FROM employees LEFT JOIN departments USING (department_id)
WHERE DATE '2026-06-30' BETWEEN hire_date AND last_day
GROUP BY ROLLUP (division, department_id)
