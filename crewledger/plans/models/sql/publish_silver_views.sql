-- uses: roster, allocations, engagements, loaded_lines
WITH sources AS (
    SELECT 'erp_roster' AS target, employee_id AS worker, position_id, termination_date AS last_day FROM roster
    UNION ALL SELECT 'hr_allocations', employee_id, position_id, assignment_end FROM allocations
    UNION ALL SELECT 'contractor_tracking', contractor_id, position_id, stated_end FROM engagements
), exports AS (
    SELECT
        target,
        code[if(target = 'erp_roster', 'employee_id', 'contractor_id')],
        code['position_id'],
        try_cast(regexp_extract(
            code[if(target = 'erp_roster', 'termination_date', 'end_date')], '^\d{4}-\d\d-\d\d$'
        ) AS DATE)
    FROM loaded_lines
), shown AS (
    SELECT 'before' AS stage, * FROM sources
    UNION ALL SELECT 'after', * FROM sources WHERE target NOT IN (SELECT target FROM exports)
    UNION ALL SELECT 'after', * FROM exports
)
SELECT
    'stg_' || t.target AS view_name,
    s.stage,
    count(shown.target) AS row_count,
    count(DISTINCT worker) AS workers,
    count(DISTINCT position_id) AS positions,
    count(shown.target) - count(last_day) AS open_rows
FROM (VALUES ('erp_roster'), ('hr_allocations'), ('contractor_tracking')) t (target)
CROSS JOIN (VALUES ('before'), ('after')) s (stage)
LEFT JOIN shown ON shown.target = t.target AND shown.stage = s.stage
GROUP BY ALL
