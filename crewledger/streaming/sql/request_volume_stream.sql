-- uses: request_rows
SELECT
    inserted_at::DATE AS request_day,
    change_type,
    count(*) AS submissions,
    count(*) FILTER (NOT is_approved) AS pending,
    count(*) FILTER (effective_date < inserted_at::DATE) AS backdated
FROM request_rows
GROUP BY ALL
