WITH
grid AS (
    SELECT DISTINCT sr_category, date_trunc('week', calendar_date)::DATE AS week_start
    FROM (SELECT DISTINCT sr_category FROM request_history), ({{history_days}})
),
counts AS (
    SELECT g.*, count(DISTINCT sr_number) AS request_count
    FROM grid AS g LEFT JOIN ({{history_with_sides}}) AS h
        ON g.sr_category IS NOT DISTINCT FROM h.sr_category AND g.week_start = h.week_start
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN row_number() OVER weeks > 3 THEN avg(request_count) OVER (weeks ROWS 3 PRECEDING) END AS avg_4_weeks,
    lag(request_count, 52) OVER weeks AS prior_year_count
FROM counts
WINDOW weeks AS (PARTITION BY sr_category ORDER BY week_start)
