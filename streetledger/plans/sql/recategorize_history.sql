SELECT DISTINCT h.* REPLACE (c.sr_category AS sr_category, c.sr_subcategory AS sr_subcategory)
FROM request_history AS h JOIN ({{load_category_csv}}) AS c ON h.sr_type = c.sr_type
