SELECT
    request_history.*, side, community_area, population, year(created_date)::INT AS year_number,
    'Q' || quarter(created_date) AS quarter_label, strftime(created_date, '%b') AS month_name,
    date_trunc('week', created_date)::DATE AS week_start, date_trunc('month', created_date)::DATE AS month_start
FROM request_history LEFT JOIN ({{build_area_dimension}}) USING (area_number)
