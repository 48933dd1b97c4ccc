-- uses: seat_stretches
SELECT
    position_id,
    min(first_day) AS period_start,
    max(last_day) AS period_end,
    max(people) AS peak_employees,
    first(first_day ORDER BY people DESC, first_day) AS peak_date
FROM (
    SELECT *, count(*) FILTER (people < 2) OVER (PARTITION BY position_id ORDER BY first_day) AS run FROM seat_stretches
)
WHERE people >= 2
GROUP BY position_id, run
