-- uses: loaded_lines
SELECT
    department_id,
    file_date,
    count(*) AS roster_rows,
    count(DISTINCT employee_id) AS employees,
    count(DISTINCT position_id) AS positions,
    count(DISTINCT (employee_id, position_id, hire_date)) FILTER (
        is_full_time AND employee_id IS NOT NULL AND position_id IS NOT NULL AND hire_date IS NOT NULL
    ) AS hire_events
FROM (
    SELECT
        file_date,
        code['department_id'] AS department_id,
        code['employee_id'] AS employee_id,
        code['position_id'] AS position_id,
        code['employee_type'] = 'FULL-TIME' AS is_full_time,
        try_cast(regexp_extract(code['hire_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date
    FROM loaded_lines WHERE target = 'erp_roster'
)
GROUP BY ALL
