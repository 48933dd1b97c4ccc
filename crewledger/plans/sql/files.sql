-- The delivered files with their header, number of data lines, and whether they are well-formed CSV.
-- uses: file_lines
SELECT
    file_id,
    folder,
    file_name,
    coalesce(header, []) AS header,
    coalesce(data_lines, 0) AS data_lines,
    content IS NOT NULL AND coalesce(fits AND len(list_distinct(header)) = len(header), true) AS well_formed
FROM inbox_files
LEFT JOIN (
    SELECT
        file_id,
        any_value(header) AS header,
        count(*) - 1 AS data_lines,
        bool_and(coalesce(len(fields) = len(header), false)) AS fits
    FROM file_lines GROUP BY file_id
) USING (file_id)
