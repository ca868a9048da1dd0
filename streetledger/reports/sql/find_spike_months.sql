WITH
facts AS ({{history_with_sides}}),
months AS (SELECT sr_type, month_start, count(DISTINCT sr_number) AS n FROM facts GROUP BY ALL),
leaders AS (
    SELECT sr_type, month_start, side, count(DISTINCT sr_number) AS n FROM facts
    WHERE side IS NOT NULL
    GROUP BY sr_type, month_start, side
    QUALIFY row_number() OVER (PARTITION BY sr_type, month_start ORDER BY n DESC, side) = 1
)
SELECT
    m.sr_type, m.month_start, m.n AS request_count, coalesce(earlier.n, 0) AS prior_count,
    m.n / earlier.n AS spike_ratio, side AS top_side, coalesce(leaders.n, 0) AS top_side_count
FROM months AS m
LEFT JOIN leaders ON m.sr_type = leaders.sr_type AND m.month_start = leaders.month_start
LEFT JOIN months AS earlier ON m.sr_type = earlier.sr_type AND m.month_start - INTERVAL 1 YEAR = earlier.month_start
WHERE m.month_start - INTERVAL 1 YEAR >= (SELECT min(month_start) FROM facts) AND m.n >= 5 AND m.n >= 2 * prior_count
