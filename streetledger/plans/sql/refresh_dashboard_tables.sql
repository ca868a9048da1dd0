WITH
facts AS ({{weekly_refresh_from_csv}}),
community_areas AS (SELECT area_numbe, min(community) AS community FROM ({{load_area_csv}}) GROUP BY area_numbe)
SELECT * FROM (WITH request_history AS (SELECT * FROM facts) SELECT * FROM ({{publish_star_schema}}))
