-- A stay begins with a booking whose eve the person does not spend on the seat, and ends likewise.
-- uses: bookings
WITH sound AS (SELECT * FROM bookings WHERE first_day <= last_day),
edges AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1 FROM sound WHERE position_id = b.position_id AND employee_id = b.employee_id
                AND b.first_day - 1 BETWEEN first_day AND last_day
        ) AS begins,
        NOT EXISTS (
            SELECT 1 FROM sound WHERE position_id = b.position_id AND employee_id = b.employee_id
                AND b.last_day + 1 BETWEEN first_day AND last_day
        ) AS ends
    FROM sound b
), stays AS (
    SELECT position_id, employee_id, opening.first_day, min(closing.last_day) AS last_day
    FROM edges opening JOIN edges closing USING (position_id, employee_id)
    WHERE opening.begins AND closing.ends AND closing.last_day >= opening.first_day
    GROUP BY ALL
)
SELECT
    position_id,
    first_day AS handover_date,
    from_employee_id,
    employee_id AS to_employee_id,
    if(least(last_day, left_on) = '9999-12-31', NULL, greatest(least(last_day, left_on) - first_day + 1, 0))::INTEGER
        AS shared_days,
    greatest(first_day - left_on - 1, 0)::INTEGER AS days_between
FROM (
    SELECT s.*, earlier.employee_id AS from_employee_id, earlier.last_day AS left_on
    FROM stays s JOIN stays earlier USING (position_id)
    WHERE (earlier.first_day, earlier.employee_id) < (s.first_day, s.employee_id)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.position_id, s.employee_id, s.first_day
        ORDER BY earlier.last_day DESC, earlier.first_day DESC, earlier.employee_id DESC
    )
)
WHERE from_employee_id <> employee_id
