-- One change per position or employee and day, numbered by date in "step".
-- uses: entity_lines, request_fields
SELECT
    entity_type,
    entity_id,
    effective_date,
    first(operation ORDER BY row_id) AS operation,
    count(*) AS line_count,
    map_from_entries(coalesce(list((field_name, new_value)) FILTER (is_last AND field_name IS NOT NULL), [])) AS fields,
    row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY effective_date) AS step
FROM (
    SELECT *, row_id = max(row_id) OVER (PARTITION BY entity_type, entity_id, effective_date, field_name) AS is_last
    FROM (
        SELECT l.* REPLACE (coalesce(l.entity_id, upper(nullif(f.new_value, ''))) AS entity_id)
        FROM entity_lines l
        LEFT JOIN request_fields f ON f.request_id = l.request_id AND f.field_name = lower(l.entity_type) || '_id'
    )
)
WHERE entity_type IN ('POSITION', 'EMPLOYEE') AND entity_id IS NOT NULL AND effective_date IS NOT NULL
GROUP BY entity_type, entity_id, effective_date
