SELECT
    quarter_start, side, sr_category, count(DISTINCT sr_number) AS request_count,
    request_count / max(of_side) AS side_share
FROM (
    SELECT *, count(DISTINCT sr_number) OVER (PARTITION BY quarter_start, side) AS of_side
    FROM ({{history_with_sides}})
)
GROUP BY quarter_start, side, sr_category
