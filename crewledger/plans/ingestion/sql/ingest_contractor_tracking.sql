-- uses: loaded_lines
SELECT
    file_name,
    file_date,
    cell['contractor_id'] AS contractor_id,
    cell['contractor_name'] AS contractor_name,
    cell['position_id'] AS position_id,
    try_cast(regexp_extract(code['start_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    cell['end_date'] AS end_date,
    cell['rate_type'] AS rate_type
FROM loaded_lines WHERE target = 'contractor_tracking'
