-- uses: roster
SELECT
    employee_id,
    count(*) AS row_count,
    count(DISTINCT (employee_name, employee_type, position_id, hire_date)) AS variants,
    min(row_id) AS first_row_id,
    max(row_id) AS last_row_id
FROM roster
WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) > 1
