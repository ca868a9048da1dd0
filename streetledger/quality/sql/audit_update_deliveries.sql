WITH
versions AS (
    SELECT
        sr_number, coalesce(fetched_at, '-infinity') AS arrived, coalesce(last_modified_date, '-infinity') AS modified
    FROM (SELECT * FROM requests_raw UNION ALL BY NAME SELECT * FROM request_updates)
),
requests AS (
    SELECT
        fetched_at, count(*) AS n, coalesce(max(last_modified_date), '-infinity') AS offered,
        (SELECT max(modified) FROM versions WHERE versions.sr_number = u.sr_number AND arrived < fetched_at) AS known
    FROM request_updates AS u
    GROUP BY fetched_at, sr_number
)
SELECT
    fetched_at, sum(n)::BIGINT AS row_count, count(*) AS request_count, count(*) - count(known) AS new_count,
    count(*) FILTER (offered > known) AS newer_count, count(*) FILTER (offered = known) AS resent_count,
    count(*) FILTER (offered < known) AS outdated_count
FROM requests
GROUP BY ALL
