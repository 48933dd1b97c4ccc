-- uses: bookings
SELECT
    employee_id, position_id, assignment_start, row_id,
    last_day AS assignment_end, allocation_factor, department_id, versions
FROM bookings
