-- uses: employees, bookings
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_sk,
    day AS full_date,
    isodow(day) AS day_of_week,
    dayname(day) AS day_name,
    dayofmonth(day) AS day_of_month,
    dayofyear(day) AS day_of_year,
    strftime(day, '%U')::INTEGER AS week_of_year,
    month(day) AS month_number,
    monthname(day) AS month_name,
    quarter(day) AS quarter,
    year(day) AS year,
    isodow(day) > 5 AS is_weekend,
    dayofmonth(day + 1) = 1 AS is_month_end,
    quarter(day + 1) <> quarter(day) AS is_quarter_end,
    year(day + 1) <> year(day) AS is_year_end,
    quarter(day) AS fiscal_quarter,
    year(day) AS fiscal_year,
    (SELECT count(*) FROM employees WHERE hire_date = day AND hire_date <= last_day) AS hires,
    (SELECT count(*) FROM employees WHERE last_day = day AND hire_date <= last_day) AS exits,
    (SELECT count(*) FROM bookings WHERE first_day = day AND first_day <= last_day) AS bookings_started,
    (SELECT count(*) FROM bookings WHERE last_day = day AND first_day <= last_day) AS bookings_ended
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2034-12-31', INTERVAL 1 DAY))::DATE AS day)
