-- uses: archived_positions, snapshots
WITH versions AS (
    SELECT
        position_id, position_title, department_id, cost_center,
        min(snapshot_date) AS effective_start_date,
        max(next_date) - 1 AS effective_end_date,
        bool_or(next_date IS NULL) AS is_current
    FROM (
        SELECT *, number - row_number() OVER (
            PARTITION BY position_id, position_title, department_id, cost_center ORDER BY number
        ) AS run
        FROM archived_positions JOIN snapshots USING (snapshot_date)
    )
    GROUP BY position_id, position_title, department_id, cost_center, run
)
SELECT
    * EXCLUDE (is_current),
    count(*) OVER (PARTITION BY position_id) AS closed_versions,
    position_id IN (SELECT position_id FROM versions WHERE is_current) AS has_current
FROM versions
WHERE NOT is_current
QUALIFY effective_start_date = max(effective_start_date) OVER (PARTITION BY position_id)
