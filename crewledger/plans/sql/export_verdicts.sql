-- The target, day and verdict of every file in the export folder.
-- uses: files, file_cells
SELECT
    file_id,
    file_name,
    target,
    try_strptime(regexp_extract(file_name[len(prefix) + 1:], '^\d{8}'), '%Y%m%d')::DATE AS file_date,
    CASE
        WHEN file_date IS NULL THEN 'unrouted'
        WHEN NOT well_formed THEN 'unreadable'
        WHEN data_lines = 0 THEN 'empty'
        WHEN NOT list_has_all(header, required) THEN 'missing_column'
        WHEN repeated.name IS NOT NULL THEN 'duplicate_key'
        ELSE 'accepted'
    END AS verdict,
    if(verdict = 'accepted', data_lines, NULL) AS data_rows
FROM files
LEFT JOIN (VALUES
    ('erp_roster_', 'erp_roster', [
        'employee_id', 'employee_name', 'employee_type', 'position_id', 'position_title', 'department_id',
        'department_name', 'cost_center', 'hire_date', 'termination_date', 'employment_status', 'source_system'
    ]),
    ('sharepoint_tracking_', 'contractor_tracking', [
        'contractor_id', 'contractor_name', 'position_id', 'start_date', 'end_date', 'rate_type'
    ]),
    ('excel_crossref_', 'position_crossref', ['position_id', 'position_title', 'department_id', 'cost_center', 'notes'])
) AS feeds(prefix, target, required) ON starts_with(file_name, prefix) AND ends_with(file_name, '.csv')
LEFT JOIN (
    SELECT DISTINCT file_id AS in_file, name FROM file_cells
    WHERE trim(value, ' ') <> ''
    GROUP BY file_id, name, upper(trim(value, ' ')) HAVING count(*) > 1
) repeated ON in_file = file_id AND repeated.name = required[1]
WHERE folder = 'inbox'
