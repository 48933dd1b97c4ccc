-- uses: employees
SELECT
    full_date, grid.department_id,
    count(employee_id) AS headcount, count(*) FILTER (employee_type = 'FULL-TIME') AS full_time
FROM (
    SELECT department_id, unnest(generate_series(DATE '2020-01-01', DATE '2026-06-30', INTERVAL 1 DAY))::DATE
        AS full_date
    FROM (SELECT DISTINCT department_id FROM employees)
) grid
LEFT JOIN employees e
    ON e.department_id IS NOT DISTINCT FROM grid.department_id AND full_date BETWEEN hire_date AND last_day
GROUP BY ALL
