-- uses: proper_cased
SELECT
    proper AS title,
    sum(uses)::BIGINT AS row_count,
    count(*) AS spellings,
    first(postitle ORDER BY uses DESC, postitle) AS usual_spelling,
    max(uses) AS usual_rows
FROM (SELECT postitle, count(DISTINCT row_id) AS uses FROM hr_allocations GROUP BY postitle)
JOIN proper_cased ON raw = postitle
WHERE proper <> ''
GROUP BY proper
