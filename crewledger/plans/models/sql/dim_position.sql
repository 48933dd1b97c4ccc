-- uses: roster_positions
SELECT
    *,
    NULL::VARCHAR AS budgeted_salary_band,
    false AS is_manager_position,
    NULL::VARCHAR AS manager_sk,
    DATE '2025-01-01' AS effective_start_date,
    DATE '9999-12-31' AS effective_end_date,
    true AS is_current,
    'ERP' AS source_system
FROM roster_positions
