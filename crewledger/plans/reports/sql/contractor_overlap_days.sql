-- uses: engagements, bookings
WITH engaged AS (
    SELECT * REPLACE (least(last_day, DATE '2026-06-30') AS last_day) FROM engagements
    WHERE contractor_id IS NOT NULL AND position_id IS NOT NULL AND first_day IS NOT NULL
), shared AS (
    SELECT DISTINCT
        c.row_id,
        unnest(generate_series(greatest(c.first_day, b.first_day), least(c.last_day, b.last_day), INTERVAL 1 DAY))
            AS day
    FROM engaged c JOIN bookings b ON b.position_id = c.position_id AND b.employee_id <> c.contractor_id
)
SELECT
    row_id, contractor_id, position_id,
    greatest(last_day - first_day + 1, 0)::INTEGER AS engaged_days,
    count(day)::INTEGER AS overlap_days,
    min(day)::DATE AS first_overlap
FROM engaged LEFT JOIN shared USING (row_id)
GROUP BY ALL
