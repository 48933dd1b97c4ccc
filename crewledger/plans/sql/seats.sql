-- The master list of positions with clean codes.
SELECT * REPLACE (
    upper(nullif(trim(department_id, ' '), '')) AS department_id,
    upper(nullif(trim(manager_employee_id, ' '), '')) AS manager_employee_id
)
FROM positions
