-- The positions and employees that the roster opens, with their attributes as text.
-- uses: roster_positions, employees
SELECT
    'POSITION' AS entity_type,
    position_id AS entity_id,
    DATE '2025-01-01' AS since,
    MAP {'position_title': position_title, 'department_id': department_id, 'cost_center': cost_center} AS attributes
FROM roster_positions
UNION ALL
SELECT
    'EMPLOYEE',
    employee_id,
    hire_date,
    MAP {'employee_name': employee_name, 'employee_type': employee_type, 'hire_date': hire_date::VARCHAR}
FROM employees
