WITH cases AS (
    SELECT sr_number, sr_type, latitude, longitude, min(created_date) AS created_date, max(closed_date) AS closed_date
    FROM request_history
    GROUP BY ALL
)
SELECT
    c.sr_number, sr_type, latitude, longitude, c.created_date, fix.sr_number AS previous_request,
    fix.closed_date AS previous_closed, (c.created_date - fix.closed_date)::INT AS gap_days
FROM cases AS c JOIN cases AS fix USING (sr_type, latitude, longitude)
WHERE c.sr_number <> fix.sr_number AND gap_days BETWEEN 1 AND 30 AND fix.closed_date >= fix.created_date
QUALIFY row_number() OVER (
    PARTITION BY c.sr_number, sr_type, latitude, longitude ORDER BY fix.closed_date DESC, fix.sr_number
) = 1
