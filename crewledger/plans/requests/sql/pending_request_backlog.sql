-- uses: requests, seats
SELECT
    seats.department_id,
    change_type,
    count(*) AS pending,
    count(*) FILTER (effective_date < DATE '2026-06-30') AS overdue,
    max(DATE '2026-06-30' - first_inserted_at::DATE)::INTEGER AS oldest_days,
    avg(DATE '2026-06-30' - first_inserted_at::DATE) AS mean_age_days
FROM requests LEFT JOIN seats USING (position_id)
WHERE NOT is_approved
GROUP BY ALL
