-- Each position's time cut at every booking boundary, with the number of people on it in each stretch.
-- uses: bookings
SELECT
    position_id,
    day AS first_day,
    lead(day) OVER (PARTITION BY position_id ORDER BY day) - 1 AS last_day,
    (
        SELECT count(DISTINCT employee_id) FROM bookings b
        WHERE b.position_id = cuts.position_id AND cuts.day BETWEEN b.first_day AND b.last_day
    ) AS people
FROM (
    SELECT DISTINCT position_id, unnest([first_day, last_day + 1]) AS day FROM bookings WHERE first_day <= last_day
) cuts
