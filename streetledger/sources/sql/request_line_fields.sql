SELECT
    file_name, line_no, line, len(f) AS field_count,
    f[1] AS sr_number, f[2] AS sr_type, f[3] AS sr_short_code, f[4] AS owner_department, f[5] AS status,
    f[6] AS origin, f[7] AS created_date, f[8] AS last_modified_date, f[9] AS closed_date,
    f[10] AS street_address, f[11] AS street_direction, f[12] AS street_name, f[13] AS street_type,
    f[14] AS community_area, f[15] AS created_hour, f[16] AS created_day_of_week, f[17] AS created_month,
    f[18] AS latitude, f[19] AS longitude
FROM (SELECT *, {{csv_fields}} AS f FROM request_csv_lines WHERE line_no <> 1 AND line <> '')
