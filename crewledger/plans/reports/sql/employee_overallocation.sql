-- uses: bookings
WITH stretches AS (
    SELECT
        employee_id,
        day AS first_day,
        lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS last_day,
        (
            SELECT coalesce(sum(allocation_factor), 0) FROM bookings b
            WHERE b.employee_id = cuts.employee_id AND cuts.day BETWEEN b.first_day AND b.last_day
        ) AS total
    FROM (SELECT DISTINCT employee_id, unnest([first_day, last_day + 1]) AS day FROM bookings) cuts
)
SELECT employee_id, min(first_day) AS period_start, max(last_day) AS period_end, max(total)::DECIMAL(18, 2) AS peak_load
FROM (SELECT *, count(*) FILTER (total <= 1) OVER (PARTITION BY employee_id ORDER BY first_day) AS run FROM stretches)
WHERE total > 1
GROUP BY employee_id, run
