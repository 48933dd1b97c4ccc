-- uses: bookings, entity_versions
WITH valid AS (
    SELECT * FROM entity_versions
    WHERE DATE '2025-12-31' BETWEEN coalesce(effective_start_date, DATE '0001-01-01') AND effective_end_date
)
SELECT
    position_id,
    employee_id,
    assignment_start,
    allocation_factor,
    p.surrogate AS position_sk,
    p.attributes['position_title'] AS position_title,
    p.attributes['department_id'] AS department_id,
    p.attributes['cost_center'] AS cost_center,
    e.surrogate AS employee_sk,
    e.attributes['employee_name'] AS employee_name,
    e.attributes['employee_type'] AS employee_type,
    try_cast(regexp_extract(e.attributes['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date
FROM bookings
LEFT JOIN valid p ON p.entity_type = 'POSITION' AND p.entity_id = position_id
LEFT JOIN valid e ON e.entity_type = 'EMPLOYEE' AND e.entity_id = employee_id
WHERE DATE '2025-12-31' BETWEEN first_day AND last_day
