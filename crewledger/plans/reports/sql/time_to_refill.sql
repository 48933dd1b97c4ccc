-- uses: seat_stretches, seats
SELECT
    department_id,
    year(last_day)::INTEGER AS year,
    count(*) AS gaps,
    avg(days) AS mean_days,
    list_sort(list(days))[(count(*) + 1) // 2] AS median_days,
    max(days) AS max_days
FROM (SELECT *, (last_day - first_day + 1)::INTEGER AS days FROM seat_stretches) JOIN seats USING (position_id)
WHERE people = 0 AND last_day IS NOT NULL
GROUP BY ALL
