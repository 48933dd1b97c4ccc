-- uses: roster, request_rows, entity_lines
SELECT source, value, count(*) AS row_count, min(row_id) AS first_row_id
FROM (
    SELECT 'erp_roster.employee_type' AS source, employee_type AS value, row_id FROM roster
    WHERE employee_type NOT IN ('FULL-TIME', 'CONTRACTOR', 'INTERN')
    UNION ALL
    SELECT 'change_requests.employee_type', employee_type, row_id FROM request_rows
    WHERE employee_type NOT IN ('FULL-TIME', 'CONTRACTOR', 'INTERN')
    UNION ALL
    SELECT 'change_requests.change_type', change_type, row_id FROM request_rows
    WHERE change_type NOT IN (SELECT change_type_sk FROM change_types)
    UNION ALL
    SELECT 'change_requests.change_reason', change_reason, row_id FROM request_rows
    WHERE change_reason NOT IN (SELECT change_reason_sk FROM change_reasons)
    UNION ALL
    SELECT 'entity_requests.entity_type', entity_type, row_id FROM entity_lines
    WHERE entity_type NOT IN ('POSITION', 'EMPLOYEE', 'DEPARTMENT')
    UNION ALL
    SELECT 'entity_requests.operation', operation, row_id FROM entity_lines
    WHERE operation NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'REACTIVATE')
)
WHERE value IS NOT NULL
GROUP BY ALL
