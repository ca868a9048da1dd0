SELECT DISTINCT * FROM ({{extract_pages_to_csv}})
