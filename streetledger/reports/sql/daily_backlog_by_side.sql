WITH requests AS (
    SELECT
        side, min(created_date) AS opens,
        CASE WHEN max(closed_date) < opens THEN opens ELSE max(closed_date) END AS closes
    FROM ({{history_with_sides}})
    GROUP BY side, sr_number
)
SELECT
    side, calendar_date, count(*) FILTER (opens = calendar_date) AS opened,
    count(*) FILTER (closes = calendar_date) AS closed,
    count(*) FILTER (opens <= calendar_date AND coalesce(closes > calendar_date, true)) AS backlog
FROM requests, ({{history_days}})
GROUP BY ALL
