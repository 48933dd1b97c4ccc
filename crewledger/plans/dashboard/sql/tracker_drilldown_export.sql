-- uses: tracker_view
SELECT
    department_id,
    position_title,
    count(DISTINCT employee_id) AS total_headcount,
    count(DISTINCT position_id) FILTER (is_overlap) AS double_filled,
    count(DISTINCT position_id) FILTER (employee_id IS NULL) AS vacant_seats,
    count(DISTINCT position_id) AS total_positions
FROM tracker_view
WHERE year(effective_date) IN (2024, 2025) AND employee_type IS DISTINCT FROM 'INTERN'
GROUP BY ALL
