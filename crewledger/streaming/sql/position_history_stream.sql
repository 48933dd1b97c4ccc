-- uses: entity_versions
SELECT
    entity_id AS position_id, effective_start_date, effective_end_date,
    attributes['position_title'] AS position_title, is_current
FROM entity_versions WHERE entity_type = 'POSITION'
