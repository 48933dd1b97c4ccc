-- The versions of every position and employee after the requests.
-- uses: entity_replay
SELECT
    entity_type,
    entity_id,
    md5(entity_id || '-' || coalesce(since::VARCHAR, '')) AS surrogate,
    attributes,
    since AS effective_start_date,
    coalesce(
        lead(effective_date) OVER steps - if(lead(operation) OVER steps = 'DEACTIVATE', 0, 1), DATE '9999-12-31'
    ) AS effective_end_date,
    lead(step) OVER steps IS NULL AS is_current,
    if(step = 0, 'ERP', 'ENTITY_MGMT') AS source_system
FROM entity_replay
WHERE outcome = 'applied'
WINDOW steps AS (PARTITION BY entity_type, entity_id ORDER BY step)
QUALIFY state = 'open'
