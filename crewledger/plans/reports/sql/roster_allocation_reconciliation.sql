-- uses: employees, bookings
SELECT
    employee_id,
    CASE
        WHEN is_employed IS NULL THEN 'not_on_roster'
        WHEN NOT is_employed THEN 'not_employed'
        WHEN held IS NULL THEN 'no_allocation'
        WHEN list_contains(held, position_id) THEN 'matched'
        ELSE 'other_position'
    END AS status,
    position_id AS roster_position_id,
    coalesce(len(held), 0) AS allocations
FROM (SELECT *, coalesce(DATE '2026-06-30' BETWEEN hire_date AND last_day, false) AS is_employed FROM employees)
FULL JOIN (
    SELECT employee_id, list(position_id) AS held FROM bookings
    WHERE DATE '2026-06-30' BETWEEN first_day AND last_day GROUP BY employee_id
) USING (employee_id)
WHERE is_employed OR held IS NOT NULL
