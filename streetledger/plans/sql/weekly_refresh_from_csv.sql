WITH requests_raw AS ({{load_request_csv}}), sr_categories AS ({{load_category_csv}})
SELECT * FROM ({{replace_history_tail}})
