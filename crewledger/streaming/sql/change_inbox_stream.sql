-- uses: change_file_verdicts, file_records, roster_positions, employees
SELECT
    code['request_id'] AS request_id,
    file_id,
    code['change_type'] AS change_type,
    code['position_id'] AS position_id,
    code['employee_id'] AS employee_id,
    try_cast(regexp_extract(code['effective_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date,
    code['approved_by'] IS NOT NULL AS is_approved,
    position_sk,
    employee_sk
FROM change_file_verdicts JOIN file_records USING (file_id)
LEFT JOIN roster_positions p ON p.position_id = code['position_id']
LEFT JOIN employees e ON e.employee_id = code['employee_id']
WHERE starts_run
QUALIFY row_number() OVER (PARTITION BY code['request_id'] ORDER BY file_id DESC, line_number DESC) = 1
