-- A vacancy starts on the window's first day or the day after a booking, and lasts until the next booking.
-- uses: bookings
SELECT
    *,
    (vacant_to - vacant_from + 1)::INTEGER AS days,
    vacant_from = DATE '2020-01-01' AS is_leading,
    vacant_to = DATE '2026-06-30' AS is_ongoing
FROM (
    SELECT position_id, vacant_from, least(DATE '2026-06-30', (
        SELECT min(first_day) - 1 FROM bookings
        WHERE position_id = starts.position_id AND first_day > vacant_from AND first_day <= last_day
    )) AS vacant_to
    FROM (
        SELECT position_id, DATE '2020-01-01' AS vacant_from FROM positions
        UNION
        SELECT position_id, last_day + 1 FROM bookings SEMI JOIN positions USING (position_id)
        WHERE first_day <= last_day
    ) starts
    WHERE vacant_from BETWEEN DATE '2020-01-01' AND DATE '2026-06-30' AND NOT EXISTS (
        SELECT 1 FROM bookings WHERE position_id = starts.position_id AND vacant_from BETWEEN first_day AND last_day
    )
)
