-- uses: requests
SELECT
    request_id, change_type, change_reason, position_id, employee_id, employee_name, employee_type,
    effective_date, request_date, requested_by, approved_by, allocation_factor, notes, inserted_at
FROM requests
