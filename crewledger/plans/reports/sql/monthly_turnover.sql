-- uses: employees, report_months
SELECT *, opening + hires - exits AS closing, exits / nullif((opening + closing) / 2, 0) AS turnover_rate
FROM (
    SELECT
        month,
        department_id,
        count(*) FILTER (hire_date < month AND last_day >= month) AS opening,
        count(*) FILTER (date_trunc('month', hire_date) = month) AS hires,
        count(*) FILTER (date_trunc('month', last_day) = month) AS exits
    FROM (SELECT *, unnest((SELECT list(month) FROM report_months)) AS month FROM employees WHERE hire_date <= last_day)
    GROUP BY ALL
)
