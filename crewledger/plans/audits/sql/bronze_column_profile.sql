-- Every table gets one uncounted row of nulls, so that an empty table still lists its columns.
WITH cells AS (
    SELECT 'erp_roster' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS counts FROM erp_roster UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'hr_allocations', *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS counts FROM hr_allocations UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'contractor_tracking', *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS counts FROM contractor_tracking UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
    UNION ALL
    SELECT 'position_crossref', *
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS counts FROM position_crossref UNION ALL BY NAME SELECT false AS counts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (counts))))
)
SELECT
    table_name,
    column_name,
    count(*) FILTER (counts) AS total_rows,
    count(*) FILTER (counts AND value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(DISTINCT value) AS distinct_values,
    count(DISTINCT value) = count(value) AS is_unique
FROM cells
GROUP BY ALL
