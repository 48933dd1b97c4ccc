-- uses: entity_versions
SELECT
    surrogate AS position_sk,
    entity_id AS position_id,
    attributes['position_title'] AS position_title,
    attributes['department_id'] AS department_id,
    attributes['cost_center'] AS cost_center,
    attributes['budgeted_salary_band'] AS budgeted_salary_band,
    coalesce(lower(attributes['is_manager_position']) = 'true', false) AS is_manager_position,
    effective_start_date, effective_end_date, is_current, source_system
FROM entity_versions WHERE entity_type = 'POSITION'
