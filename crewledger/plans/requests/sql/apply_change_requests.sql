-- uses: request_rows, employees
SELECT
    request_id,
    (row_number() OVER versions)::INTEGER AS event_version,
    md5(concat_ws('-', 'request', r.row_id, request_id)) AS event_id,
    r.position_id, employee_sk, change_type_sk, change_reason_sk, requested_by, approved_by, effective_date,
    request_date AS requested_date,
    lead(event_id) OVER versions AS superseded_by,
    lead(event_id) OVER versions IS NULL AS is_latest
FROM request_rows r
JOIN change_types ON change_type_sk = change_type
LEFT JOIN change_reasons ON change_reason_sk = change_reason
LEFT JOIN employees e ON e.employee_id = r.employee_id
WHERE is_approved AND request_id IS NOT NULL AND r.position_id IS NOT NULL AND effective_date IS NOT NULL
WINDOW versions AS (PARTITION BY request_id ORDER BY inserted_at, r.row_id)
