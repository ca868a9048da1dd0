{{column_profile(sr_number)}}
UNION ALL {{column_profile(sr_type)}}
UNION ALL {{column_profile(sr_short_code)}}
UNION ALL {{column_profile(owner_department)}}
UNION ALL {{column_profile(status)}}
UNION ALL {{column_profile(origin)}}
UNION ALL {{column_profile(created_date)}}
UNION ALL {{column_profile(last_modified_date)}}
UNION ALL {{column_profile(closed_date)}}
UNION ALL {{column_profile(street_address)}}
UNION ALL {{column_profile(street_direction)}}
UNION ALL {{column_profile(street_name)}}
UNION ALL {{column_profile(street_type)}}
UNION ALL {{column_profile(community_area)}}
UNION ALL {{column_profile(created_hour)}}
UNION ALL {{column_profile(created_day_of_week)}}
UNION ALL {{column_profile(created_month)}}
UNION ALL {{column_profile(latitude)}}
UNION ALL {{column_profile(longitude)}}
