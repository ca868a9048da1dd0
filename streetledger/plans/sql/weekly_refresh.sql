WITH
requests_raw AS (SELECT * FROM ({{extract_pages_to_csv}}) WHERE sr_number IS NOT NULL),
sr_categories AS ({{load_category_csv}})
SELECT * FROM ({{replace_history_tail}})
