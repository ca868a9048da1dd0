SELECT
    request_history.*,
    side,
    year(created_date)::INT AS year_number,
    date_trunc('quarter', created_date)::DATE AS quarter_start,
    date_trunc('month', created_date)::DATE AS month_start,
    date_trunc('week', created_date)::DATE AS week_start
FROM request_history LEFT JOIN area_population USING (area_number)
