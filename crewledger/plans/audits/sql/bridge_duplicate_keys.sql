-- uses: allocations, roster_positions, employees
SELECT
    p.position_id, e.employee_id, a.assignment_start,
    count(*) AS row_count, min(a.row_id) AS first_row_id, max(a.row_id) AS last_row_id
FROM allocations a
LEFT JOIN roster_positions p ON p.position_id = a.position_id
LEFT JOIN employees e ON e.employee_id = a.employee_id
GROUP BY ALL HAVING count(*) > 1
