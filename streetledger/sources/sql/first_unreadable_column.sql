CASE
    WHEN {{read_timestamp(created_date)}} IS NULL THEN 'created_date'
    WHEN last_modified_date <> '' AND {{read_timestamp(last_modified_date)}} IS NULL THEN 'last_modified_date'
    WHEN closed_date <> '' AND {{read_timestamp(closed_date)}} IS NULL THEN 'closed_date'
    WHEN community_area <> '' AND {{read_integer(community_area)}} IS NULL THEN 'community_area'
    WHEN created_hour <> '' AND TRY_CAST({{read_integer(created_hour)}} AS INT) IS NULL THEN 'created_hour'
    WHEN created_day_of_week <> '' AND TRY_CAST({{read_integer(created_day_of_week)}} AS INT) IS NULL
        THEN 'created_day_of_week'
    WHEN created_month <> '' AND TRY_CAST({{read_integer(created_month)}} AS INT) IS NULL THEN 'created_month'
    WHEN latitude <> '' AND {{read_decimal(latitude)}} IS NULL THEN 'latitude'
    WHEN longitude <> '' AND {{read_decimal(longitude)}} IS NULL THEN 'longitude'
END
