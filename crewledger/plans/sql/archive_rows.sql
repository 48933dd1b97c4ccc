-- The cleaned rows of the earlier roster exports.
-- uses: proper_cased
SELECT
    row_id,
    snapshot_date,
    upper(nullif(trim(employee_id, ' '), '')) AS employee_id,
    (SELECT proper FROM proper_cased WHERE raw = r.employee_name) AS employee_name,
    upper(nullif(trim(employee_type, ' '), '')) AS employee_type,
    upper(nullif(trim(position_id, ' '), '')) AS position_id,
    trim(position_title, ' ') AS position_title,
    (SELECT proper FROM proper_cased WHERE raw = r.position_title) AS proper_title,
    upper(nullif(trim(department_id, ' '), '')) AS department_id,
    trim(cost_center, ' ') AS cost_center,
    hire_date,
    try_cast(regexp_extract(termination_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS termination_date
FROM erp_roster_archive r
