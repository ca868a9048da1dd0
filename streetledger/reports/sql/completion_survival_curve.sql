WITH
requests AS (
    SELECT sr_type, closed_date, (coalesce(closed_date::DATE, DATE '2025-11-02') - created_date::DATE)::INT AS d
    FROM ({{latest_requests}})
    WHERE status IN ('Open', 'Completed') AND sr_type IS NOT NULL AND d >= 0
),
steps AS (
    SELECT
        sr_type, d AS elapsed_days,
        (SELECT count(*) FROM requests AS other WHERE other.sr_type = r.sr_type AND other.d >= r.d) AS at_risk,
        count(*) AS completed_count
    FROM requests AS r
    WHERE closed_date IS NOT NULL
    GROUP BY sr_type, d
)
SELECT *, product(1 - completed_count / at_risk) OVER (PARTITION BY sr_type ORDER BY elapsed_days) AS still_open_share
FROM steps
