SELECT
    owner_department, date_trunc('month', created_date)::DATE AS month_start, count(*) AS request_count,
    count(*) FILTER (status = 'Open') AS open_count, count(*) FILTER (status = 'Completed') AS completed_count,
    count(*) FILTER (status = 'Canceled') AS canceled_count,
    request_count - open_count - completed_count - canceled_count AS other_count,
    avg({{elapsed_days}}) FILTER (status = 'Completed' AND closed_date >= created_date) AS avg_days
FROM ({{latest_requests}})
GROUP BY owner_department, month_start
