-- uses: allocations, roster, engagements, seats
SELECT relation, missing_id, count(*) AS row_count
FROM (
    SELECT 'hr_allocations.emp_id' AS relation, 'employee' AS kind, employee_id AS missing_id FROM allocations
    UNION ALL SELECT 'positions.manager_employee_id', 'employee', manager_employee_id FROM seats
    UNION ALL SELECT 'hr_allocations.pos_id', 'position', position_id FROM allocations
    UNION ALL SELECT 'erp_roster.position_id', 'position', position_id FROM roster
    UNION ALL SELECT 'contractor_tracking.position_id', 'position', position_id FROM engagements
    UNION ALL SELECT 'position_crossref.position_id', 'position', upper(trim(position_id, ' ')) FROM position_crossref
    UNION ALL SELECT 'hr_allocations.dept_code', 'department', department_id FROM allocations
    UNION ALL SELECT 'erp_roster.department_id', 'department', department_id FROM roster
) ANTI JOIN (
    SELECT 'employee' AS kind, employee_id AS missing_id FROM roster
    UNION ALL SELECT 'position', position_id FROM positions
    UNION ALL SELECT 'department', department_id FROM departments
) USING (kind, missing_id)
WHERE missing_id <> ''
GROUP BY ALL
