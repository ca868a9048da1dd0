SELECT owner_department, status, count(*) AS request_count, min(created_date) AS oldest_created
FROM ({{upsert_request_updates}})
GROUP BY ALL
