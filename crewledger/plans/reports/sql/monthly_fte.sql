-- uses: bookings, report_months
SELECT
    month,
    department_id,
    sum(
        coalesce(allocation_factor, 0) * (least(last_day, month_end) - greatest(first_day, month) + 1)
    )::DECIMAL(18, 2) AS factor_days,
    factor_days::DOUBLE / day(month_end) AS fte,
    count(DISTINCT employee_id) AS employees
FROM bookings JOIN report_months ON first_day <= month_end AND last_day >= month
WHERE first_day <= last_day
GROUP BY month, month_end, department_id
