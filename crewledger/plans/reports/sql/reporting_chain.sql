-- uses: reporting_lines, superiors
WITH tops AS (SELECT employee_id AS top_id FROM reporting_lines WHERE manager_id IS NULL),
rooted AS (
    SELECT employee_id, top_id, steps AS depth FROM superiors JOIN tops ON top_id = manager_id
    UNION ALL SELECT top_id, top_id, 0 FROM tops
)
SELECT
    employee_id,
    manager_id,
    CASE
        WHEN top_id IS NOT NULL THEN 'rooted'
        WHEN employee_id IN (SELECT employee_id FROM superiors WHERE manager_id = employee_id) THEN 'in_loop'
        ELSE 'below_loop'
    END AS status,
    top_id,
    depth
FROM reporting_lines LEFT JOIN rooted USING (employee_id)
