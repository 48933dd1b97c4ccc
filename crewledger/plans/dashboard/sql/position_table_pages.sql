-- uses: roster_positions
SELECT
    position_id, position_title, department_id,
    (row_number() OVER by_id + 9) // 10 AS page,
    ((row_number() OVER by_id - 1) % 10 + 1)::INTEGER AS row_on_page,
    (count(*) OVER () + 9) // 10 AS total_pages
FROM roster_positions
WHERE position_id ILIKE '%ca%' OR position_title ILIKE '%ca%' OR department_id ILIKE '%ca%'
WINDOW by_id AS (ORDER BY position_id)
