-- uses: roster_positions
SELECT
    search, position_id, position_title, department_id, cost_center,
    row_number() OVER (PARTITION BY search ORDER BY position_id) AS list_rank
FROM (SELECT *, unnest(['Lead', '12', 'Sen_or%Plan']) AS search FROM roster_positions)
WHERE position_title LIKE '%' || search || '%' OR position_id LIKE '%' || search || '%'
