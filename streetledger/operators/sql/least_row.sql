sr_type, sr_short_code, owner_department, status, origin, created_date, closed_date, street_address,
street_direction, street_name, street_type, community_area, created_hour, created_day_of_week, created_month,
latitude, longitude
