-- The data lines of well-formed files as maps by header name: "cell" as written, "code" trimmed and upper-cased.
-- uses: files, file_lines
SELECT
    file_id,
    line_number,
    map(l.header, list_transform(fields, lambda value: nullif(value, ''))) AS cell,
    map(l.header, list_transform(fields, lambda value: upper(nullif(trim(value, ' '), '')))) AS code
FROM (SELECT * FROM file_lines SEMI JOIN (SELECT * FROM files WHERE well_formed) USING (file_id)) l
WHERE line_number > 1
