WITH recent AS ({{process_recent_requests}})
SELECT * FROM request_history WHERE coalesce(created_date < (SELECT min(created_date) FROM recent), true)
UNION ALL
SELECT * FROM recent
