WITH
recent_rows AS ({{process_recent_requests}}),
kept AS (
    SELECT * FROM request_history WHERE coalesce(created_date < (SELECT min(created_date) FROM recent_rows), true)
)
SELECT 1 AS stage_no, 'raw' AS stage_name, count(*) AS row_count, count(DISTINCT sr_number) AS request_count
FROM requests_raw
UNION ALL SELECT 2, 'cleaned', count(*), count(DISTINCT sr_number) FROM ({{clean_request_details}})
UNION ALL SELECT 3, 'staged', count(*), count(DISTINCT sr_number) FROM ({{stage_requests}})
UNION ALL SELECT 4, 'recent', count(*), count(DISTINCT sr_number) FROM recent_rows
UNION ALL SELECT 5, 'history_kept', count(*), count(DISTINCT sr_number) FROM kept
UNION ALL SELECT 6, 'processed', count(*), count(DISTINCT sr_number) FROM ({{replace_history_tail}})
