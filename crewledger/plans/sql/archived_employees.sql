-- Each employee's last row in each earlier export.
-- uses: archive_rows
SELECT * FROM archive_rows
WHERE employee_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY snapshot_date, employee_id)
