-- uses: allocations
SELECT
    employee_id,
    position_id,
    count(*) AS versions,
    count(*) FILTER (last_day = DATE '9999-12-31') AS open_rows,
    count(*) FILTER (first_day IS NULL) AS undated_rows,
    count(*) FILTER (first_day > last_day) AS reversed_rows,
    count(*) FILTER (first_day <= last_day AND first_day <= earlier_end) AS overlapping_rows
FROM (
    SELECT *, max(last_day) FILTER (first_day <= last_day) OVER (
        PARTITION BY employee_id, position_id ORDER BY first_day, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_end
    FROM allocations WHERE employee_id IS NOT NULL AND position_id IS NOT NULL
)
GROUP BY employee_id, position_id
HAVING open_rows > 1 OR undated_rows > 0 OR reversed_rows > 0 OR overlapping_rows > 0
