-- uses: hires, employees
SELECT
    md5(concat_ws('-', employee_id, h.position_id, h.hire_date)) AS event_id,
    h.position_id,
    employee_sk,
    'NEW_HIRE' AS change_type_sk,
    'system' AS requested_by,
    NULL::VARCHAR AS approved_by,
    h.hire_date AS effective_date,
    h.hire_date AS requested_date,
    NULL::VARCHAR AS change_reason_sk,
    'Initial load' AS change_notes,
    NULL::VARCHAR AS old_value,
    json_object('employee_id', employee_id, 'position_id', h.position_id)::VARCHAR AS new_value,
    1 AS event_version,
    NULL::VARCHAR AS superseded_by
FROM hires h JOIN employees USING (employee_id)
