-- uses: bookings, seat_stretches
SELECT
    position_id,
    count(*) AS allocations,
    count(DISTINCT employee_id) AS employees,
    first_overlap IS NOT NULL AS is_double_filled,
    first_overlap
FROM bookings
LEFT JOIN (
    SELECT position_id, min(first_day) AS first_overlap FROM seat_stretches WHERE people >= 2 GROUP BY position_id
) USING (position_id)
GROUP BY ALL
