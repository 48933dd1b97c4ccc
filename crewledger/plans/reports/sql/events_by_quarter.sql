-- uses: hires, request_rows
SELECT
    year(day)::INTEGER AS fiscal_year,
    quarter(day)::INTEGER AS fiscal_quarter,
    origin, change_type_category, change_type_sk, change_reason_sk,
    count(*) AS events
FROM (
    SELECT 'roster' AS origin, hire_date AS day, 'NEW_HIRE' AS change_type_sk, NULL AS change_reason_sk FROM hires
    UNION ALL
    SELECT 'request', effective_date, change_type_sk, change_reason_sk
    FROM request_rows
    JOIN change_types ON change_type_sk = change_type
    LEFT JOIN change_reasons ON change_reason_sk = change_reason
    WHERE is_approved AND request_id IS NOT NULL AND position_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY inserted_at DESC, row_id DESC) = 1
)
LEFT JOIN change_types USING (change_type_sk)
GROUP BY ALL
