-- uses: entity_versions
SELECT test_name, failures, failures = 0 AS passed
FROM (
    SELECT
        'dim_' || kind || '.' || unnest([
            kind || '_sk_unique', kind || '_sk_not_null', kind || '_id_not_null',
            'date_order', 'one_current_version', 'no_overlapping_versions'
        ]) AS test_name,
        unnest([
            count(DISTINCT surrogate) FILTER (same_key > 1),
            count(entity_type) FILTER (surrogate IS NULL),
            count(entity_type) FILTER (entity_id IS NULL),
            count(*) FILTER (effective_start_date > effective_end_date),
            count(DISTINCT entity_id) FILTER (current_versions > 1),
            count(*) FILTER (effective_start_date <= previous_end)
        ]) AS failures
    FROM (VALUES ('position'), ('employee')) AS kinds(kind)
    LEFT JOIN (
        SELECT
            *,
            count(*) OVER (PARTITION BY entity_type, surrogate) AS same_key,
            count(*) FILTER (is_current) OVER entity AS current_versions,
            lag(effective_end_date) OVER (entity ORDER BY effective_start_date NULLS FIRST) AS previous_end
        FROM entity_versions
        WINDOW entity AS (PARTITION BY entity_type, entity_id)
    ) ON entity_type = upper(kind)
    GROUP BY kind
    UNION ALL
    SELECT 'dim_position.department_id_listed', count(DISTINCT attributes['department_id'])
    FROM entity_versions ANTI JOIN departments ON department_id = attributes['department_id']
    WHERE entity_type = 'POSITION' AND is_current
)
