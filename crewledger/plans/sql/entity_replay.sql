-- The state of every position and employee after each of its changes, taken one by one. Step 0 is the start.
-- uses: entity_starts, entity_changes
WITH RECURSIVE replay AS (
    SELECT
        entity_type, entity_id, 0::BIGINT AS step, since AS effective_date, NULL::VARCHAR AS operation,
        if(attributes IS NULL, NULL, 'applied') AS outcome, if(attributes IS NULL, 'unknown', 'open') AS state,
        since, attributes
    FROM entity_starts
    FULL JOIN (SELECT DISTINCT entity_type, entity_id FROM entity_changes) USING (entity_type, entity_id)
    UNION ALL
    SELECT
        entity_type, entity_id, step, effective_date, operation, outcome,
        CASE WHEN outcome <> 'applied' THEN state WHEN operation = 'DEACTIVATE' THEN 'closed' ELSE 'open' END,
        if(outcome = 'applied' AND operation <> 'DEACTIVATE', effective_date, since),
        CASE
            WHEN outcome = 'applied' AND operation = 'UPDATE' THEN map_concat(attributes, fields)
            WHEN outcome = 'applied' AND operation = 'CREATE' THEN map_concat(
                MAP {'position_title': '', 'department_id': '', 'cost_center': ''},
                MAP {'employee_name': '', 'employee_type': 'FULL-TIME', 'hire_date': effective_date::VARCHAR},
                fields,
                MAP {'termination_date': NULL::VARCHAR}
            )
            ELSE attributes
        END
    FROM (
        SELECT c.*, r.state, r.since, r.attributes, CASE
            WHEN coalesce(c.operation, '') NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'REACTIVATE')
                THEN 'unknown_operation'
            WHEN c.effective_date <= r.since THEN 'too_early'
            WHEN c.operation IN ('CREATE', 'REACTIVATE') AND r.state = 'open' THEN 'already_open'
            WHEN c.operation <> 'CREATE' AND r.state = 'unknown' THEN 'no_history'
            WHEN c.operation IN ('UPDATE', 'DEACTIVATE') AND r.state = 'closed' THEN 'not_open'
            ELSE 'applied'
        END AS outcome
        FROM replay r
        JOIN entity_changes c ON c.entity_type = r.entity_type AND c.entity_id = r.entity_id AND c.step = r.step + 1
    )
)
SELECT * FROM replay
