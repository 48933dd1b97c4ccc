-- The latest row of each staffing request, with figures over all of its rows.
-- uses: request_rows
SELECT
    *,
    count(*) OVER request AS versions,
    min(inserted_at) OVER request AS first_inserted_at,
    min(inserted_at) FILTER (is_approved) OVER request AS first_approved_at
FROM request_rows
WHERE request_id IS NOT NULL
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY inserted_at DESC, row_id DESC) = 1
