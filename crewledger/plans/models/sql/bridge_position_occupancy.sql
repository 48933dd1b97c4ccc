-- uses: flagged_allocations, roster_positions, employees
SELECT a.row_id, position_sk, employee_sk, assignment_start, a.last_day AS assignment_end, allocation_factor, is_overlap
FROM flagged_allocations a
LEFT JOIN roster_positions p ON p.position_id = a.position_id
LEFT JOIN employees e ON e.employee_id = a.employee_id
