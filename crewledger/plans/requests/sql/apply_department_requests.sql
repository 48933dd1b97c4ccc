-- uses: folded_requests
WITH RECURSIVE changes AS (
    SELECT
        entity_id AS department_id, operation, map_from_entries(fields) AS fields,
        row_number() OVER (PARTITION BY entity_id ORDER BY effective_date, first_row_id) AS step
    FROM folded_requests
    WHERE entity_type = 'DEPARTMENT' AND entity_id IS NOT NULL AND effective_date IS NOT NULL
), replay AS (
    SELECT department_id, 0::BIGINT AS step, attributes, is_active
    FROM (
        SELECT
            department_id,
            MAP {'department_name': department_name, 'division': division, 'cost_center_lead': cost_center_lead}
                AS attributes,
            is_active
        FROM departments
    ) FULL JOIN (SELECT DISTINCT department_id FROM changes) USING (department_id)
    UNION ALL
    SELECT
        c.department_id,
        c.step,
        CASE
            WHEN attributes IS NULL AND operation = 'CREATE'
                THEN map_concat(MAP {'department_name': '', 'division': '', 'cost_center_lead': ''}, fields)
            WHEN attributes IS NOT NULL AND operation = 'UPDATE' THEN map_concat(attributes, fields)
            ELSE attributes
        END,
        CASE
            WHEN attributes IS NULL OR operation = 'REACTIVATE' THEN true
            WHEN operation = 'DEACTIVATE' THEN false
            ELSE is_active
        END
    FROM replay r JOIN changes c ON c.department_id = r.department_id AND c.step = r.step + 1
)
SELECT
    department_id AS department_sk,
    department_id,
    attributes['department_name'] AS department_name,
    attributes['division'] AS division,
    attributes['cost_center_lead'] AS cost_center_lead,
    is_active
FROM replay
WHERE attributes IS NOT NULL
QUALIFY step = max(step) OVER (PARTITION BY department_id)
