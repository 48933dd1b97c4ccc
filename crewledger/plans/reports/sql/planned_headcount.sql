-- uses: employees, requests, seats
WITH planned AS (
    SELECT seats.department_id, change_type, effective_date FROM requests JOIN seats USING (position_id)
    WHERE is_approved AND effective_date > DATE '2026-06-30'
)
SELECT *, current_headcount + planned_hires - planned_exits AS planned_headcount
FROM (
    SELECT
        department_id,
        month_end,
        (
            SELECT count(*) FROM employees
            WHERE department_id = grid.department_id AND DATE '2026-06-30' BETWEEN hire_date AND last_day
        ) AS current_headcount,
        count(*) FILTER (change_type = 'NEW_HIRE' AND effective_date <= month_end) AS planned_hires,
        count(*) FILTER (change_type = 'EXIT' AND effective_date <= month_end) AS planned_exits
    FROM (SELECT department_id, last_day(make_date(2026, unnest(range(7, 13)), 1)) AS month_end FROM departments) grid
    LEFT JOIN planned USING (department_id)
    GROUP BY department_id, month_end
)
