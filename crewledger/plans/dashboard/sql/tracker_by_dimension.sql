-- uses: tracker_view
SELECT
    dimension,
    value,
    count(DISTINCT employee_id) AS total_headcount,
    count(DISTINCT position_id) FILTER (is_overlap) AS double_filled,
    count(DISTINCT position_id) FILTER (employee_id IS NULL) AS vacant_seats,
    count(DISTINCT position_id) AS total_positions
FROM tracker_view UNPIVOT INCLUDE NULLS (
    value FOR dimension IN (position_title, cost_center, department_id, employee_type, change_type_sk)
)
GROUP BY ALL
