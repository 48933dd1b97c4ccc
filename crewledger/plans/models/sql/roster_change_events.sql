-- uses: archived_employees, snapshots
WITH active AS (
    SELECT * FROM archived_employees JOIN snapshots USING (snapshot_date)
    WHERE termination_date IS NULL OR termination_date >= snapshot_date
)
SELECT
    s.snapshot_date,
    coalesce(later.employee_id, earlier.employee_id) AS employee_id,
    CASE
        WHEN earlier.employee_id IS NULL THEN 'NEW_HIRE'
        WHEN later.employee_id IS NULL THEN 'EXIT'
        WHEN later.position_id IS DISTINCT FROM earlier.position_id THEN 'TRANSITION'
        WHEN later.proper_title IS DISTINCT FROM earlier.proper_title THEN 'TITLE_CHANGE'
    END AS change_type,
    earlier.position_id AS old_position_id,
    later.position_id AS new_position_id
FROM active earlier
FULL JOIN active later ON later.employee_id = earlier.employee_id AND later.number = earlier.number + 1
JOIN snapshots s ON s.number = coalesce(later.number, earlier.number + 1)
WHERE s.number > 1 AND change_type IS NOT NULL
