-- uses: request_rows, change_file_verdicts, file_records
WITH lines AS (
    SELECT
        request_id, 'table' AS route, inserted_at AS stamp, row_id AS number, 0 AS line_number,
        change_type, position_id, employee_id, effective_date, is_approved
    FROM request_rows
    UNION ALL
    SELECT
        code['request_id'], 'file', arrived_at, file_id, line_number,
        code['change_type'], code['position_id'], code['employee_id'],
        try_cast(regexp_extract(code['effective_date'], '^\d{4}-\d\d-\d\d$') AS DATE), code['approved_by'] IS NOT NULL
    FROM change_file_verdicts JOIN file_records USING (file_id) JOIN inbox_files USING (file_id)
    WHERE starts_run
), revisions AS (
    SELECT
        request_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY stamp, route DESC, number, line_number))::INTEGER
            AS revision,
        route, change_type, position_id, employee_id, effective_date,
        CASE
            WHEN position_id IS NULL OR effective_date IS NULL OR change_type_sk IS NULL THEN 'invalid'
            WHEN is_approved THEN 'event'
            ELSE 'pending'
        END AS status
    FROM lines LEFT JOIN change_types ON change_type_sk = change_type
    WHERE request_id IS NOT NULL
)
SELECT
    *,
    if(status = 'event', row_number() OVER alike, NULL)::INTEGER AS event_version,
    status = 'event' AND lead(revision) OVER alike IS NULL AS is_latest
FROM revisions
WINDOW alike AS (PARTITION BY request_id, status ORDER BY revision)
