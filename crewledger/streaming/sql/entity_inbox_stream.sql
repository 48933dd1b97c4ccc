-- uses: entity_file_verdicts, file_records, entity_starts
WITH RECURSIVE headings AS (
    SELECT
        file_id,
        code['entity_type'] AS entity_type,
        code['operation'] AS operation,
        try_cast(regexp_extract(code['effective_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date,
        coalesce(code['entity_id'], (
            SELECT last(line.code['new_value'] ORDER BY line.line_number) FROM file_records line
            WHERE line.file_id = r.file_id AND line.code['field_name'] = r.code['entity_type'] || '_ID'
        )) AS entity_id
    FROM file_records r JOIN entity_file_verdicts USING (file_id)
    WHERE starts_run AND line_number = 2
), changes AS (
    SELECT
        entity_type, entity_id, effective_date, first(operation ORDER BY file_id) AS operation,
        row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY effective_date) AS step
    FROM headings
    WHERE entity_type <> 'DEPARTMENT' AND entity_id IS NOT NULL AND effective_date IS NOT NULL
    GROUP BY entity_type, entity_id, effective_date
), replay AS (
    SELECT
        entity_type, entity_id, since, 0::BIGINT AS step,
        (attributes IS NOT NULL)::BIGINT AS versions, attributes IS NOT NULL AS is_current
    FROM (SELECT DISTINCT entity_type, entity_id FROM changes) LEFT JOIN entity_starts USING (entity_type, entity_id)
    UNION ALL
    SELECT entity_type, entity_id, since, step, versions + opens::BIGINT, opens OR (is_current AND NOT closes)
    FROM (
        SELECT
            r.* REPLACE (c.step AS step),
            coalesce(effective_date > since, true) AS in_time,
            in_time AND operation = 'DEACTIVATE' AS closes,
            in_time AND CASE operation
                WHEN 'UPDATE' THEN is_current
                WHEN 'CREATE' THEN NOT is_current
                WHEN 'REACTIVATE' THEN NOT is_current AND versions > 0
                ELSE false
            END AS opens
        FROM replay r
        JOIN changes c ON c.entity_type = r.entity_type AND c.entity_id = r.entity_id AND c.step = r.step + 1
    )
)
SELECT entity_type, entity_id, versions, is_current
FROM replay
QUALIFY step = max(step) OVER (PARTITION BY entity_type, entity_id)
