-- uses: archive_rows, archived_employees
SELECT
    md5(concat_ws('-', h.employee_id, h.position_id, h.hire_date)) AS event_id,
    h.employee_id,
    h.position_id,
    h.hire_date AS effective_date,
    md5(e.employee_id || '-' || coalesce(e.hire_date::VARCHAR, '')) AS employee_sk,
    first_loaded
FROM (
    SELECT employee_id, position_id, hire_date, min(snapshot_date) AS first_loaded FROM archive_rows
    WHERE employee_type = 'FULL-TIME' AND position_id IS NOT NULL AND hire_date IS NOT NULL
    GROUP BY ALL
) h
JOIN archived_employees e ON e.employee_id = h.employee_id AND e.snapshot_date = first_loaded
