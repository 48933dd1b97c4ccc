-- The dashboard's wide view: every position with each of its allocations and each of its hire events.
-- uses: roster_positions, flagged_allocations, employees, hires
SELECT
    p.position_id, p.position_title, p.cost_center, p.department_id,
    e.employee_id, e.employee_name, e.employee_type, a.allocation_factor, a.is_overlap,
    if(h.hire_date IS NULL, NULL, 'NEW_HIRE') AS change_type_sk, h.hire_date AS effective_date
FROM roster_positions p
LEFT JOIN flagged_allocations a ON a.position_id = p.position_id
LEFT JOIN employees e ON e.employee_id = a.employee_id
LEFT JOIN hires h ON h.position_id = p.position_id
