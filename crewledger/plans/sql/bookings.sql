-- The last allocation row of each employee, position and start.
-- uses: allocations
SELECT *, count(*) OVER booking AS versions
FROM allocations
WHERE employee_id IS NOT NULL AND position_id IS NOT NULL AND first_day IS NOT NULL
WINDOW booking AS (PARTITION BY employee_id, position_id, first_day)
QUALIFY row_id = max(row_id) OVER booking
