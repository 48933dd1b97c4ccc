-- The cleaned rows of the contractor list.
-- uses: proper_cased
SELECT
    row_id,
    upper(nullif(trim(contractor_id, ' '), '')) AS contractor_id,
    (SELECT proper FROM proper_cased WHERE raw = c.contractor_name) AS contractor_name,
    upper(nullif(trim(position_id, ' '), '')) AS position_id,
    start_date AS first_day,
    try_cast(regexp_extract(end_date, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS stated_end,
    coalesce(stated_end, DATE '9999-12-31') AS last_day,
    rate_type
FROM contractor_tracking c
