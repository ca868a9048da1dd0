WITH states AS (
    SELECT sr_number, last_modified_date AS seen_at, bool_or(status = 'Completed') AS is_completed
    FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
    WHERE last_modified_date IS NOT NULL AND status IN ('Open', 'Completed')
    GROUP BY ALL
)
SELECT
    sr_number, seen_at AS reopened_at, lag(seen_at) OVER request AS completed_at,
    min(seen_at) FILTER (is_completed) OVER (request ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
        AS completed_again_at
FROM states
WINDOW request AS (PARTITION BY sr_number ORDER BY seen_at)
QUALIFY NOT is_completed AND lag(is_completed) OVER request
