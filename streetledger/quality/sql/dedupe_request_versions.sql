SELECT *
FROM ({{latest_requests}})
JOIN (SELECT sr_number, count(*) AS row_count FROM requests_raw GROUP BY ALL) USING (sr_number)
JOIN (SELECT sr_number, count(*) AS version_count FROM (SELECT DISTINCT * FROM requests_raw) GROUP BY ALL)
    USING (sr_number)
