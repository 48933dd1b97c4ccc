-- uses: entity_versions
SELECT
    surrogate AS employee_sk,
    entity_id AS employee_id,
    attributes['employee_name'] AS employee_name,
    attributes['employee_type'] AS employee_type,
    try_cast(regexp_extract(attributes['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
    try_cast(regexp_extract(attributes['termination_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS termination_date,
    effective_start_date, effective_end_date, is_current
FROM entity_versions WHERE entity_type = 'EMPLOYEE'
