-- uses: roster
SELECT
    position_id, position_title, department_id, cost_center,
    count(*) AS roster_rows,
    count(*) OVER (PARTITION BY position_id) AS variants,
    max(row_id) = max(max(row_id)) OVER (PARTITION BY position_id) AS is_winner
FROM roster
WHERE position_id IS NOT NULL
GROUP BY position_id, position_title, department_id, cost_center
QUALIFY variants > 1
