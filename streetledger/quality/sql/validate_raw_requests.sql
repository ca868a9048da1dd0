WITH findings AS (
    SELECT sr_number, unnest([
        CASE WHEN closed_date < created_date THEN 'closed_before_created' END,
        CASE WHEN status = 'Completed' AND closed_date IS NULL THEN 'completed_without_closing' END,
        CASE WHEN status = 'Open' AND closed_date IS NOT NULL THEN 'open_with_closing' END,
        CASE WHEN coalesce(status, '') NOT IN ('Open', 'Completed', 'Canceled', 'Closed') THEN 'unknown_status' END,
        CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_coordinates' END,
        CASE WHEN latitude = 0 AND longitude = 0 THEN 'zero_coordinates' END,
        CASE WHEN community_area IS NOT NULL AND area_numbe IS NULL THEN 'unknown_area' END,
        CASE
            WHEN created_hour <> hour(created_date)
                OR created_month <> month(created_date)
                OR created_day_of_week <> dayofweek(created_date) + 1
                THEN 'clock_mismatch'
        END
    ]) AS rule_name
    FROM requests_raw LEFT JOIN community_areas ON community_area = area_numbe
)
SELECT sr_number, rule_name, count(*) AS row_count FROM findings WHERE rule_name IS NOT NULL GROUP BY ALL
