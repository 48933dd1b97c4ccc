-- Each position as its last roster row describes it.
-- uses: roster
SELECT md5(position_id || '-2025-01-01') AS position_sk, position_id, position_title, department_id, cost_center
FROM roster
WHERE position_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY position_id)
