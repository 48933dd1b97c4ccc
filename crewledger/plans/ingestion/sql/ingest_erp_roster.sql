-- uses: loaded_lines
SELECT
    file_name,
    file_date,
    cell['employee_id'] AS employee_id,
    cell['employee_name'] AS employee_name,
    cell['employee_type'] AS employee_type,
    cell['position_id'] AS position_id,
    cell['position_title'] AS position_title,
    cell['department_id'] AS department_id,
    cell['department_name'] AS department_name,
    cell['cost_center'] AS cost_center,
    try_cast(regexp_extract(code['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
    cell['termination_date'] AS termination_date,
    cell['employment_status'] AS employment_status,
    cell['source_system'] AS source_system
FROM loaded_lines WHERE target = 'erp_roster'
