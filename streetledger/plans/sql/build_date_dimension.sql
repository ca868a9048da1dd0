WITH days AS (
    SELECT unnest(generate_series(
        coalesce((SELECT min(created_date) FROM request_history), min(created_date)::DATE),
        max(created_date)::DATE,
        INTERVAL 1 DAY
    ))::DATE AS d
    FROM requests_raw
)
SELECT
    d AS calendar_date, month(d)::INT AS month_number, strftime(d, '%b') AS month_name,
    year(d)::INT AS year_number, 'Q' || quarter(d) AS quarter_label, date_trunc('week', d)::DATE AS week_start,
    date_trunc('month', d)::DATE AS month_start, date_trunc('quarter', d)::DATE AS quarter_start,
    date_trunc('year', d)::DATE AS year_start
FROM days
