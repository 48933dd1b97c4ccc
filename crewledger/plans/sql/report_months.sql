-- The months of the reporting window.
SELECT month::DATE AS month, last_day(month::DATE) AS month_end
FROM generate_series(DATE '2020-01-01', DATE '2026-06-01', INTERVAL 1 MONTH) AS months(month)
