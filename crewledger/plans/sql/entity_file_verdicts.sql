-- The verdict on every master-data request file.
-- uses: files, file_records
SELECT
    file_id, file_name, errors = '' AS approved, errors,
    errors = '' AND file_id = min(file_id) OVER (PARTITION BY file_name, errors) AS starts_run
FROM (
    SELECT file_id, file_name, CASE
        WHEN NOT well_formed THEN 'unreadable'
        WHEN NOT list_has_all(header, required)
            THEN array_to_string(['missing:' || name FOR name IN required IF NOT list_contains(header, name)], ',')
        ELSE concat_ws(',', if(bad_type, 'invalid_entity_type', NULL), if(bad_operation, 'invalid_operation', NULL))
    END AS errors
    FROM (
        SELECT *, ['request_id', 'request_date', 'requested_by', 'effective_date', 'entity_type', 'operation']
            AS required
        FROM files WHERE folder = 'entity_requests' AND ends_with(file_name, '.csv')
    )
    LEFT JOIN (
        SELECT
            file_id,
            bool_or(coalesce(code['entity_type'], '') NOT IN ('POSITION', 'EMPLOYEE', 'DEPARTMENT')) AS bad_type,
            bool_or(coalesce(code['operation'], '') NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'REACTIVATE'))
                AS bad_operation
        FROM file_records GROUP BY file_id
    ) USING (file_id)
)
