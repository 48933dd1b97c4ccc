-- uses: entity_versions
SELECT
    search,
    entity_id AS employee_id,
    attributes['employee_name'] AS employee_name,
    attributes['employee_type'] AS employee_type,
    try_cast(regexp_extract(attributes['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
    effective_start_date,
    effective_end_date,
    row_number() OVER (PARTITION BY search ORDER BY entity_id, effective_start_date NULLS FIRST) AS list_rank
FROM (SELECT *, unnest(['berg', '1_5']) AS search FROM entity_versions)
WHERE entity_type = 'EMPLOYEE' AND NOT is_current
    AND (employee_name LIKE '%' || search || '%' OR entity_id LIKE '%' || search || '%')
