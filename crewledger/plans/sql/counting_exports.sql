-- The last delivery of each routed name, and whether it belongs to its target's newest day with an accepted file.
-- uses: export_verdicts
SELECT *, file_date
    IS NOT DISTINCT FROM max(file_date) FILTER (verdict = 'accepted') OVER (PARTITION BY target) AS is_loaded
FROM (SELECT * FROM export_verdicts QUALIFY file_id = max(file_id) OVER (PARTITION BY file_name))
WHERE verdict <> 'unrouted'
