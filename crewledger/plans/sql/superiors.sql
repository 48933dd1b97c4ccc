-- Everybody whom an employee's reporting line reaches, with the steps it takes to get there first.
-- uses: reporting_lines
WITH RECURSIVE walk AS (
    SELECT employee_id, manager_id, [manager_id] AS path FROM reporting_lines WHERE manager_id IS NOT NULL
    UNION ALL
    SELECT walk.employee_id, above.manager_id, list_append(path, above.manager_id)
    FROM walk JOIN reporting_lines above ON above.employee_id = walk.manager_id
    WHERE NOT list_contains(path, above.manager_id)
)
SELECT employee_id, manager_id, len(path)::INTEGER AS steps FROM walk
