WITH requests AS (
    SELECT sr_type, year_number, side, sr_number, max(completion_days) AS d FROM ({{history_with_sides}})
    WHERE side IS NOT NULL AND completion_days IS NOT NULL
    GROUP BY ALL
)
SELECT
    sr_type, year_number,
    (row_number() OVER (PARTITION BY sr_type, year_number ORDER BY round(avg(d), 6) DESC, side))::INT AS slow_rank,
    side, count(*) AS completed_count, avg(d) AS avg_days
FROM requests
GROUP BY sr_type, year_number, side
QUALIFY slow_rank <= 2
