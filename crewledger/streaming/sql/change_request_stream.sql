-- uses: requests
SELECT
    request_id, row_id, inserted_at, change_type, position_id, employee_id, effective_date, is_approved,
    versions, first_inserted_at
FROM requests
