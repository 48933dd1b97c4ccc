-- uses: employees
SELECT
    department_id,
    last_day < DATE '2026-06-30' AS has_left,
    count(*) AS employees,
    avg(days) AS mean_days,
    list_sort(list(days))[ceil(0.25 * count(*))::BIGINT] AS p25_days,
    list_sort(list(days))[ceil(0.5 * count(*))::BIGINT] AS median_days,
    list_sort(list(days))[ceil(0.9 * count(*))::BIGINT] AS p90_days
FROM (SELECT *, (least(last_day, DATE '2026-06-30') - hire_date + 1)::INTEGER AS days FROM employees)
WHERE days >= 1
GROUP BY ALL
