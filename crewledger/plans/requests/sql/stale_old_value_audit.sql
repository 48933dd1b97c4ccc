-- uses: entity_lines
SELECT
    row_id, entity_type, entity_id, field_name, effective_date, old_value,
    lag(new_value) OVER settings AS expected_value,
    lag(row_id) OVER settings AS previous_row_id
FROM entity_lines
WHERE operation IN ('CREATE', 'UPDATE')
    AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND field_name IS NOT NULL AND effective_date IS NOT NULL
WINDOW settings AS (PARTITION BY entity_type, entity_id, field_name ORDER BY effective_date, row_id)
QUALIFY operation = 'UPDATE' AND previous_row_id IS NOT NULL
    AND old_value <> '' AND old_value IS DISTINCT FROM expected_value
