-- uses: bookings
WITH sound AS (SELECT * FROM bookings WHERE first_day <= last_day)
SELECT own.row_id, own.position_id, own.employee_id, count(other.row_id) AS overlapping_allocations
FROM sound own
LEFT JOIN sound other ON other.position_id = own.position_id AND other.employee_id <> own.employee_id
    AND other.first_day <= own.last_day AND other.last_day >= own.first_day
GROUP BY ALL
