-- Each employee's manager, if that is an employee too.
-- uses: employees, seats
SELECT e.employee_id, manager.employee_id AS manager_id
FROM employees e
LEFT JOIN seats USING (position_id)
LEFT JOIN employees manager ON manager.employee_id = seats.manager_employee_id
