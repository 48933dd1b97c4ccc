-- uses: engagements
WITH served AS (
    SELECT
        row_id, contractor_id, position_id,
        unnest(generate_series(first_day, least(last_day, DATE '2026-06-30'), INTERVAL 1 DAY))::DATE AS day
    FROM engagements WHERE contractor_id IS NOT NULL
)
SELECT
    contractor_id,
    min(day) AS spell_start,
    max(day) AS spell_end,
    count(DISTINCT day)::INTEGER AS days,
    count(DISTINCT row_id) AS engagements,
    count(DISTINCT position_id) AS positions,
    max(day) = DATE '2026-06-30' AS is_ongoing
FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY contractor_id ORDER BY day))::INTEGER AS spell FROM served)
GROUP BY contractor_id, spell
