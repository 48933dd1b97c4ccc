-- The data lines of each target's newest export.
-- uses: counting_exports, file_records
SELECT target, file_name, file_date, cell, code
FROM counting_exports JOIN file_records USING (file_id)
WHERE is_loaded AND verdict = 'accepted'
