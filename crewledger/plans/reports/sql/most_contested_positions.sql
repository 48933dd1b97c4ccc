-- uses: seat_stretches, seats
SELECT
    department_id,
    (row_number() OVER (PARTITION BY department_id ORDER BY double_filled_days DESC, position_id))::INTEGER AS place,
    position_id,
    double_filled_days
FROM (
    SELECT
        position_id,
        sum(least(last_day, DATE '2025-12-31') - greatest(first_day, DATE '2025-01-01') + 1)::INTEGER
            AS double_filled_days
    FROM seat_stretches
    WHERE people >= 2 AND first_day <= DATE '2025-12-31' AND last_day >= DATE '2025-01-01'
    GROUP BY position_id
) JOIN seats USING (position_id)
QUALIFY place <= 10
