WITH
usual AS (
    SELECT side, sr_type, count(DISTINCT sr_number) AS past, (SELECT count(*) FROM ({{history_days}})) AS span
    FROM request_history JOIN area_population USING (area_number)
    GROUP BY side, sr_type
),
windows AS (
    SELECT
        side, sr_type, time_bucket(INTERVAL 6 HOUR, created_date) - to_hours(earlier) AS window_start,
        count(DISTINCT sr_number) AS request_count
    FROM requests_raw JOIN area_population ON community_area = area_number, range(0, 24, 6) AS starts (earlier)
    GROUP BY ALL
)
SELECT side, sr_type, window_start, request_count, past / span AS usual_per_day
FROM windows JOIN usual USING (side, sr_type)
WHERE request_count >= 3 AND request_count * span >= 10 * past
