-- uses: archived_employees, snapshots
SELECT
    md5(employee_id || '-' || min(snapshot_date)) AS employee_sk,
    employee_id, employee_name, employee_type, position_id, department_id,
    min(snapshot_date) AS effective_start_date,
    max(coalesce(next_date - 1, DATE '9999-12-31')) AS effective_end_date,
    bool_or(next_date IS NULL) AS is_current
FROM (
    SELECT *, number - row_number() OVER (
        PARTITION BY employee_id, employee_name, employee_type, position_id, department_id ORDER BY number
    ) AS run
    FROM archived_employees JOIN snapshots USING (snapshot_date)
)
GROUP BY employee_id, employee_name, employee_type, position_id, department_id, run
