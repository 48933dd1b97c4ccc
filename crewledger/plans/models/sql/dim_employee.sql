-- uses: employees
SELECT
    employee_sk, employee_id, employee_name, employee_type, hire_date,
    NULL::DATE AS termination_date,
    true AS is_current,
    hire_date AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date,
    'ERP' AS source_system
FROM employees
