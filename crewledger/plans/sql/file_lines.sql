-- The non-empty lines of the delivered files. Line 1 is the header; "fields" is null if a line is no CSV record.
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_number) AS header
FROM (
    SELECT file_id, line_number, CASE
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r]*),)+') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda value: if(value[1] = '"', replace(value[2:-2], '""', '"'), value)
        )
    END AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT file_id, list_filter(
                regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n|\r$'), lambda line: line <> ''
            ) AS lines
            FROM inbox_files
        )
    )
)
