-- The cleaned rows of the allocation feed, redelivered ones once.
-- uses: proper_cased
SELECT
    row_id,
    upper(nullif(trim(emp_id, ' '), '')) AS employee_id,
    (SELECT proper FROM proper_cased WHERE raw = empname) AS employee_name,
    upper(nullif(trim(pos_id, ' '), '')) AS position_id,
    (SELECT proper FROM proper_cased WHERE raw = postitle) AS position_title,
    upper(nullif(trim(dept_code, ' '), '')) AS department_id,
    alloc_factor AS allocation_factor,
    start_dt AS assignment_start,
    try_cast(regexp_extract(end_dt, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS assignment_end,
    start_dt AS first_day,
    coalesce(assignment_end, DATE '9999-12-31') AS last_day
FROM (SELECT DISTINCT * FROM hr_allocations)
