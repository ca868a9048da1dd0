WITH RECURSIVE
reports AS (
    SELECT * FROM ({{latest_requests}})
    WHERE status IN ('Open', 'Completed') AND sr_type IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.sr_number AS member, b.sr_number AS neighbour
    FROM reports AS a JOIN reports AS b USING (sr_type)
    WHERE abs(epoch_us(a.created_date) - epoch_us(b.created_date)) <= 86400000000
        AND ((a.latitude - b.latitude) * 111000) ** 2 + ((a.longitude - b.longitude) * 79000) ** 2 <= 50 ** 2
),
reached (sr_number, member) AS (
    SELECT sr_number, sr_number FROM reports
    UNION
    SELECT sr_number, neighbour FROM reached JOIN links USING (member)
)
SELECT reached.sr_number, min(member) AS incident_id, count(*) AS incident_size, min(created_date) AS incident_start
FROM reached JOIN reports ON member = reports.sr_number
GROUP BY ALL
