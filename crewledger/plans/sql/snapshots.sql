-- The days of the earlier exports, numbered, each with the one that follows it.
SELECT snapshot_date, row_number() OVER in_order AS number, lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT snapshot_date FROM erp_roster_archive)
WINDOW in_order AS (ORDER BY snapshot_date)
