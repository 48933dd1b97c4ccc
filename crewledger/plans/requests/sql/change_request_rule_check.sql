-- uses: request_rows, roster
SELECT *, bool_and(is_valid) OVER (PARTITION BY source_file) AS file_valid
FROM (
    SELECT *, NOT (
        unknown_position OR unknown_employee OR repeated_id OR past_date
        OR unknown_type OR "conflict" OR bad_employee_type
    ) AS is_valid
    FROM (
        SELECT
            row_id,
            source_file,
            change_type IS DISTINCT FROM 'NEW_HIRE'
                AND NOT EXISTS (SELECT 1 FROM roster WHERE position_id = r.position_id) AS unknown_position,
            change_type IS DISTINCT FROM 'NEW_HIRE'
                AND (change_type IS DISTINCT FROM 'VACANCY' OR employee_id IS NOT NULL)
                AND NOT EXISTS (SELECT 1 FROM roster WHERE employee_id = r.employee_id) AS unknown_employee,
            EXISTS (SELECT 1 FROM request_rows WHERE row_id < r.row_id AND request_id = r.request_id) AS repeated_id,
            effective_date IS NULL OR effective_date < load_date AS past_date,
            NOT EXISTS (SELECT 1 FROM change_types WHERE change_type_sk = r.change_type) AS unknown_type,
            EXISTS (
                SELECT 1 FROM request_rows
                WHERE row_id < r.row_id AND request_id <> r.request_id AND effective_date >= r.load_date
                    AND position_id = r.position_id AND employee_id = r.employee_id
            ) AS "conflict",
            coalesce(employee_type NOT IN ('FULL-TIME', 'CONTRACTOR', 'INTERN'), false) AS bad_employee_type
        FROM request_rows r
    )
)
