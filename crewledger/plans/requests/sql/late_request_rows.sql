-- uses: request_rows, requests
SELECT * FROM (
    SELECT
        row_id, request_id, load_date, inserted_at,
        (SELECT max(inserted_at) FROM request_rows WHERE load_date < r.load_date) AS high_water_mark,
        (load_date - inserted_at::DATE)::INTEGER AS days_late,
        row_id IN (SELECT row_id FROM requests) AS is_latest_version
    FROM request_rows r
)
WHERE inserted_at <= high_water_mark
