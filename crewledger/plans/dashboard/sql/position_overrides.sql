-- uses: roster_positions
SELECT * EXCLUDE (before), [position_title, department_id, cost_center] IS DISTINCT FROM before AS is_changed
FROM (
    SELECT
        p.position_id,
        coalesce(nullif(trim(o.position_title, ' '), ''), p.position_title) AS position_title,
        coalesce(upper(nullif(trim(o.department_id, ' '), '')), p.department_id) AS department_id,
        coalesce(nullif(trim(o.cost_center, ' '), ''), p.cost_center) AS cost_center,
        trim(o.notes, ' ') AS notes,
        [p.position_title, p.department_id, p.cost_center] AS before
    FROM roster_positions p LEFT JOIN position_crossref o ON upper(trim(o.position_id, ' ')) = p.position_id
    QUALIFY row_number() OVER (PARTITION BY p.position_id ORDER BY o.row_id DESC) = 1
)
