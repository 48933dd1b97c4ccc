-- The table's lines followed by those of the files that count, each under its file's first heading.
-- Naming this first makes the other definitions read both.
-- uses: entity_file_verdicts, file_records
SELECT row_id, request_id, entity_type, operation, entity_id, effective_date, field_name, old_value, new_value
FROM main.entity_requests
UNION ALL
SELECT
    (1::HUGEINT << 64) + row_number() OVER (ORDER BY file_id, line_number),
    chr(0) || file_id,
    first(cell['entity_type']) OVER file,
    first(cell['operation']) OVER file,
    first(cell['entity_id']) OVER file,
    first(cell['effective_date']) OVER file,
    cell['field_name'],
    cell['old_value'],
    cell['new_value']
FROM file_records JOIN entity_file_verdicts USING (file_id)
WHERE starts_run
WINDOW file AS (PARTITION BY file_id ORDER BY line_number)
