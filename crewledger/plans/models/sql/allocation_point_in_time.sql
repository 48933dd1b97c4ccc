-- uses: allocations, archived_positions
SELECT a.row_id, a.position_id, a.assignment_start, p.snapshot_date, p.position_title, p.department_id, p.cost_center
FROM allocations a
LEFT JOIN archived_positions p ON p.position_id = a.position_id AND p.snapshot_date <= a.assignment_start
QUALIFY row_number() OVER (PARTITION BY a.row_id ORDER BY p.snapshot_date DESC) = 1
