-- The verdict on every staffing request file.
-- uses: files, file_records
SELECT
    file_id, file_name, errors = '' AS approved, errors,
    errors = '' AND file_id = min(file_id) OVER (PARTITION BY file_name, errors) AS starts_run
FROM (
    SELECT file_id, file_name, CASE
        WHEN NOT well_formed THEN 'unreadable'
        WHEN NOT list_has_all(header, required)
            THEN array_to_string(['missing:' || name FOR name IN required IF NOT list_contains(header, name)], ',')
        ELSE concat_ws(
            ',',
            nullif(array_to_string(['empty:' || name FOR name IN required IF list_contains(blank, name)], ','), ''),
            if(has_unknown_type, 'invalid_change_type', NULL)
        )
    END AS errors
    FROM (
        SELECT *, ['request_id', 'request_date', 'requested_by', 'effective_date', 'change_type', 'position_id']
            AS required
        FROM files WHERE folder = 'change_requests' AND ends_with(file_name, '.csv')
    )
    LEFT JOIN (
        SELECT
            file_id,
            flatten(list([entry.key FOR entry IN map_entries(code) IF entry.value IS NULL])) AS blank,
            bool_or(change_type_sk IS NULL) AS has_unknown_type
        FROM file_records LEFT JOIN change_types ON change_type_sk = code['change_type']
        GROUP BY file_id
    ) USING (file_id)
)
