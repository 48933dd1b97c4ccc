-- uses: tracker_view
SELECT
    grain,
    date_trunc(grain, effective_date)::DATE AS period_start,
    count(DISTINCT employee_id) AS total_headcount,
    count(DISTINCT position_id) FILTER (is_overlap) AS double_filled,
    count(DISTINCT position_id) FILTER (employee_id IS NULL) AS vacant_seats,
    count(DISTINCT position_id) AS total_positions
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM tracker_view WHERE effective_date IS NOT NULL)
GROUP BY ALL
