-- The cleaned lines of the master-data requests, redelivered ones once.
SELECT DISTINCT
    row_id,
    upper(nullif(trim(request_id, ' '), '')) AS request_id,
    upper(nullif(trim(entity_type, ' '), '')) AS entity_type,
    upper(nullif(trim(operation, ' '), '')) AS operation,
    upper(nullif(trim(entity_id, ' '), '')) AS entity_id,
    try_cast(regexp_extract(effective_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS effective_date,
    lower(nullif(trim(field_name, ' '), '')) AS field_name,
    trim(old_value, ' ') AS old_value,
    trim(new_value, ' ') AS new_value
FROM entity_requests
