-- uses: counting_exports
SELECT
    target,
    file_date,
    count(*) FILTER (verdict = 'accepted') AS accepted_files,
    count(*) FILTER (verdict <> 'accepted') AS failed_files,
    coalesce(sum(data_rows), 0)::BIGINT AS data_rows,
    is_loaded
FROM counting_exports
GROUP BY ALL
