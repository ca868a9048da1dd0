sr_number, sr_type, sr_short_code, owner_department, status, origin,
{{read_timestamp(created_date)}} AS created_date,
{{read_timestamp(last_modified_date)}} AS last_modified_date,
{{read_timestamp(closed_date)}} AS closed_date,
street_address, street_direction, street_name, street_type,
{{read_integer(community_area)}} AS community_area,
TRY_CAST({{read_integer(created_hour)}} AS INT) AS created_hour,
TRY_CAST({{read_integer(created_day_of_week)}} AS INT) AS created_day_of_week,
TRY_CAST({{read_integer(created_month)}} AS INT) AS created_month,
{{read_decimal(latitude)}} AS latitude,
{{read_decimal(longitude)}} AS longitude
