-- uses: loaded_lines
SELECT
    file_name,
    file_date,
    cell['position_id'] AS position_id,
    cell['position_title'] AS position_title,
    cell['department_id'] AS department_id,
    cell['cost_center'] AS cost_center,
    cell['notes'] AS notes
FROM loaded_lines WHERE target = 'position_crossref'
