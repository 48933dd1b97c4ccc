-- Each employee as their last roster row describes them.
-- uses: roster
SELECT
    *,
    coalesce(termination_date, DATE '9999-12-31') AS last_day,
    md5(employee_id || '-' || coalesce(hire_date::VARCHAR, '')) AS employee_sk
FROM roster
WHERE employee_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_id)
