SELECT f[1] AS sr_category, f[2] AS sr_subcategory, f[3] AS sr_type
FROM (SELECT {{csv_fields}} AS f FROM lookup_csv_lines WHERE file_name = 'categories.csv' AND line_no <> 1)
WHERE len(f) = 3
