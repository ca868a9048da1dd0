SELECT unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE AS calendar_date
FROM request_history
