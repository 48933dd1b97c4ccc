-- uses: bookings, engagements
WITH booked AS (SELECT * FROM bookings WHERE DATE '2026-06-30' BETWEEN first_day AND last_day),
engaged AS (
    SELECT * FROM engagements c
    WHERE DATE '2026-06-30' BETWEEN first_day AND last_day
        AND NOT EXISTS (SELECT 1 FROM booked WHERE position_id = c.position_id AND employee_id = c.contractor_id)
)
SELECT *, CASE employees + contractors WHEN 0 THEN 'vacant' WHEN 1 THEN 'filled' ELSE 'double_filled' END AS status
FROM (
    SELECT
        position_id,
        (SELECT count(DISTINCT employee_id) FROM booked WHERE position_id = p.position_id) AS employees,
        (SELECT count(DISTINCT contractor_id) FROM engaged WHERE position_id = p.position_id) AS contractors,
        (SELECT coalesce(sum(allocation_factor), 0) FROM booked WHERE position_id = p.position_id)::DECIMAL(18, 2)
            AS fte
    FROM positions p
)
