-- uses: employees
SELECT
    date_trunc('quarter', hire_date)::DATE AS cohort,
    employee_type,
    horizon_days,
    count(*) AS observed,
    count(*) FILTER (last_day >= hire_date + horizon_days) AS retained,
    retained / observed AS retention
FROM (SELECT *, unnest([90, 180, 365, 730]) AS horizon_days FROM employees WHERE hire_date <= last_day)
WHERE hire_date + horizon_days <= DATE '2026-06-30'
GROUP BY cohort, employee_type, horizon_days
