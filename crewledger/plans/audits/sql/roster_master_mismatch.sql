-- uses: employees, seats
WITH compared AS (
    SELECT
        e.employee_id,
        e.position_id,
        s.position_id IS NOT NULL AS has_position,
        d.department_id IS NOT NULL AS has_department,
        unnest(['position_title', 'department_id', 'cost_center', 'department_name']) AS issue,
        nullif(trim(unnest([e.position_title, e.department_id, e.cost_center, e.department_name]), ' '), '')
            AS roster_value,
        nullif(trim(unnest([s.position_title, s.department_id, s.cost_center, d.department_name]), ' '), '')
            AS master_value
    FROM employees e
    LEFT JOIN seats s ON s.position_id = e.position_id
    LEFT JOIN departments d ON d.department_id = s.department_id
)
SELECT employee_id, issue, position_id, roster_value, master_value FROM compared
WHERE if(issue = 'department_name', has_department, has_position)
    AND translate(roster_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        IS DISTINCT FROM translate(master_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
UNION
SELECT employee_id, if(has_position, 'unknown_department', 'unknown_position'), position_id, NULL, NULL FROM compared
WHERE NOT has_department
