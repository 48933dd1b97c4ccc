-- uses: employees, engagements
WITH tracked AS (
    SELECT *, count(*) OVER (PARTITION BY contractor_id) AS engagements FROM engagements
    WHERE contractor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contractor_id ORDER BY first_day DESC NULLS LAST, row_id DESC) = 1
)
SELECT *, coalesce(DATE '2026-06-30' BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31'), false) AS is_active
FROM (
    SELECT
        employee_id AS worker_id, if(contractor_id IS NULL, 'roster', 'both') AS source, employee_name AS worker_name,
        employee_type, e.position_id, hire_date AS start_date, termination_date AS end_date,
        coalesce(t.engagements, 0) AS engagements
    FROM employees e LEFT JOIN tracked t ON contractor_id = employee_id
    UNION ALL
    SELECT contractor_id, 'tracking', contractor_name, 'CONTRACTOR', position_id, first_day, stated_end, engagements
    FROM tracked WHERE contractor_id NOT IN (SELECT employee_id FROM employees)
)
