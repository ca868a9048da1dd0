SELECT
    '$1' AS column_name, count(*) - count($1) AS null_count, count(DISTINCT $1) AS distinct_count,
    (SELECT coalesce(max(n), 0) FROM (SELECT count($1) AS n FROM requests_raw GROUP BY $1)) AS top_count,
    max(CASE WHEN typeof($1) = 'VARCHAR' THEN length($1::VARCHAR) END)::INT AS max_length
FROM requests_raw
