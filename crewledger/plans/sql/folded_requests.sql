-- One row per master-data request.
-- uses: entity_lines, request_fields
SELECT
    request_id,
    entity_type,
    operation,
    coalesce(l.entity_id, (
        SELECT upper(nullif(f.new_value, '')) FROM request_fields f
        WHERE f.request_id = l.request_id AND f.field_name = lower(l.entity_type) || '_id'
            AND l.entity_type IN ('POSITION', 'EMPLOYEE', 'DEPARTMENT')
    )) AS entity_id,
    effective_date,
    coalesce((
        SELECT list({'name': f.field_name, 'value': f.new_value} ORDER BY f.field_name)
        FROM request_fields f WHERE f.request_id = l.request_id
    ), []) AS fields,
    count(*) OVER (PARTITION BY request_id) AS line_count,
    row_id AS first_row_id
FROM entity_lines l
WHERE request_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY request_id)
