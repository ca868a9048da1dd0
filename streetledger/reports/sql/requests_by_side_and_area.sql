WITH
facts AS (
    SELECT *, count(DISTINCT sr_number) OVER (PARTITION BY quarter_start, side) AS side_request_count
    FROM ({{history_with_sides}})
),
counts AS (
    SELECT quarter_start, area_number, side, community, count(DISTINCT sr_number) AS request_count, side_request_count
    FROM facts LEFT JOIN community_areas ON area_number = area_numbe
    GROUP BY ALL
)
SELECT *, (rank() OVER (PARTITION BY quarter_start, side ORDER BY request_count DESC))::INT AS area_rank FROM counts
