-- The cleaned rows of the staffing requests, redelivered ones once.
SELECT
    * REPLACE (
        upper(nullif(trim(request_id, ' '), '')) AS request_id,
        upper(nullif(trim(change_type, ' '), '')) AS change_type,
        upper(nullif(trim(change_reason, ' '), '')) AS change_reason,
        upper(nullif(trim(position_id, ' '), '')) AS position_id,
        upper(nullif(trim(employee_id, ' '), '')) AS employee_id,
        upper(nullif(trim(employee_type, ' '), '')) AS employee_type,
        trim(employee_name, ' ') AS employee_name,
        trim(requested_by, ' ') AS requested_by,
        trim(approved_by, ' ') AS approved_by,
        trim(notes, ' ') AS notes,
        try_cast(regexp_extract(request_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS request_date,
        try_cast(regexp_extract(effective_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS effective_date,
        try_cast(round(try_cast(
            regexp_extract(allocation_factor, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(38, 30)
        ), 2) AS DECIMAL(3, 2)) AS allocation_factor
    ),
    coalesce(trim(approved_by, ' ') <> '', false) AS is_approved
FROM (SELECT DISTINCT * FROM change_requests)
