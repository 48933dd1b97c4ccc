-- Every allocation, and whether somebody else's on the same position overlaps it.
-- uses: allocations
SELECT *, EXISTS (
    SELECT 1 FROM allocations other
    WHERE other.position_id = own.position_id AND other.employee_id <> own.employee_id
        AND other.first_day <= own.last_day AND other.last_day >= own.first_day
) AS is_overlap
FROM allocations own
