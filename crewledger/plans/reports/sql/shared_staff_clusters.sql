-- Every position passes the lowest id that it knows on to its neighbours, until nothing changes.
-- uses: allocations
WITH RECURSIVE links AS (
    SELECT DISTINCT employee_id, position_id FROM allocations WHERE employee_id IS NOT NULL AND position_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.position_id, b.position_id AS neighbour FROM links a JOIN links b USING (employee_id)
), spread AS (
    SELECT DISTINCT position_id, position_id AS cluster_id, true AS changed FROM links
    UNION ALL
    SELECT neighbour, min(cluster_id), min(cluster_id) < min(cluster_id) FILTER (position_id = neighbour)
    FROM (SELECT * FROM spread QUALIFY bool_or(changed) OVER ()) JOIN neighbours USING (position_id)
    GROUP BY neighbour
), members AS (
    SELECT position_id, min(cluster_id) AS cluster_id FROM spread GROUP BY position_id
)
SELECT position_id, cluster_id, positions, employees
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT position_id) AS positions, count(DISTINCT employee_id) AS employees
    FROM members JOIN links USING (position_id) GROUP BY cluster_id
) USING (cluster_id)
