WITH current_requests AS ({{upsert_request_updates}})
SELECT * REPLACE (CASE WHEN status = 'Open' THEN DATE '2025-12-28' - created_date END AS open_days)
FROM (WITH requests_raw AS (SELECT * FROM current_requests) SELECT * FROM ({{process_recent_requests}}))
