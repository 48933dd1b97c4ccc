-- uses: superiors
SELECT manager_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports, max(steps) AS levels_below
FROM superiors
WHERE employee_id <> manager_id
GROUP BY manager_id
