-- uses: roster, allocations, roster_positions, employees
WITH position_candidates AS (SELECT DISTINCT position_id, position_title, department_id, cost_center FROM roster),
employee_candidates AS (SELECT DISTINCT employee_id, employee_name, employee_type, hire_date FROM roster),
events AS (
    SELECT *, employee_id IS NOT NULL AND position_id IS NOT NULL AND hire_date IS NOT NULL AS is_complete
    FROM roster WHERE employee_type = 'FULL-TIME'
),
bridge AS (
    SELECT p.position_id, e.employee_id, a.assignment_start
    FROM allocations a
    LEFT JOIN roster_positions p ON p.position_id = a.position_id
    LEFT JOIN employees e ON e.employee_id = a.employee_id
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'position_sk_unique' AS test_name, count(*) AS failures
    FROM (SELECT 1 FROM position_candidates GROUP BY position_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'employee_sk_unique', count(*)
    FROM (SELECT 1 FROM employee_candidates GROUP BY employee_id, hire_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'position_id_not_null', count(*) FROM position_candidates WHERE position_id IS NULL
    UNION ALL
    SELECT 'employee_id_not_null', count(*) FROM employee_candidates WHERE employee_id IS NULL
    UNION ALL
    SELECT 'event_id_not_null', count(*) FROM events WHERE NOT is_complete
    UNION ALL
    SELECT 'event_id_unique', count(*)
    FROM (SELECT 1 FROM events WHERE is_complete GROUP BY employee_id, position_id, hire_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'bridge_combination_unique', count(*)
    FROM (SELECT 1 FROM bridge GROUP BY position_id, employee_id, assignment_start HAVING count(*) > 1)
    UNION ALL
    SELECT 'assignment_date_order', count(*) FROM allocations WHERE assignment_start > assignment_end
)
