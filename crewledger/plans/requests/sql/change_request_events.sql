-- uses: requests, roster_positions, employees
SELECT
    request_id, change_type, change_reason, r.position_id, r.employee_id, effective_date,
    position_sk, p.department_id AS department_sk, employee_sk
FROM requests r
LEFT JOIN roster_positions p ON p.position_id = r.position_id
LEFT JOIN employees e ON e.employee_id = r.employee_id
