-- The last value that each master-data request gives to each field.
-- uses: entity_lines
SELECT request_id, field_name, new_value
FROM entity_lines
WHERE request_id IS NOT NULL AND field_name IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY request_id, field_name)
