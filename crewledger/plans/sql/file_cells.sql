-- The non-empty values of the data lines under their header names.
-- uses: file_lines
SELECT * FROM (
    SELECT file_id, line_number, unnest(header) AS name, unnest(fields) AS value FROM file_lines WHERE line_number > 1
)
WHERE value <> ''
