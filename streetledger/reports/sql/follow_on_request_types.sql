WITH
occurrences AS (
    SELECT DISTINCT latitude, longitude, sr_type, created_date FROM request_history
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
followed AS (
    SELECT DISTINCT a.*, b.sr_type AS next_type
    FROM occurrences AS a JOIN occurrences AS b USING (latitude, longitude)
    WHERE a.sr_type <> b.sr_type AND b.created_date - a.created_date BETWEEN 1 AND 30
)
SELECT
    sr_type AS first_type, next_type, first_events, count(*) AS followed_events,
    count(DISTINCT (latitude, longitude)) AS place_count, followed_events / first_events AS follow_share
FROM followed JOIN (SELECT sr_type, count(*) AS first_events FROM occurrences GROUP BY ALL) USING (sr_type)
GROUP BY sr_type, next_type, first_events
