-- uses: bookings
SELECT
    year(first_day)::INTEGER AS year, from_department, department_id AS to_department,
    count(*) AS transfers, count(DISTINCT employee_id) AS employees
FROM (
    SELECT *, lag(department_id) OVER career AS from_department, lag(position_id) OVER career AS from_position
    FROM bookings
    WHERE allocation_factor > 0.5 AND department_id IS NOT NULL
    WINDOW career AS (PARTITION BY employee_id ORDER BY first_day, row_id)
)
WHERE from_department <> department_id AND from_position <> position_id
GROUP BY ALL
