WITH requests_raw AS ({{load_request_csv}})
SELECT 'backup' AS table_name, * FROM request_history
UNION ALL
SELECT 'processed', * FROM ({{replace_history_tail}})
