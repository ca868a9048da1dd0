WITH
rules (rule_no, rule_name) AS (
    VALUES (1, 'excluded_type'), (2, 'unlisted_type'), (3, 'no_coordinates'), (4, 'other_status'), (5, 'no_area'),
        (6, 'any')
),
judged AS (
    SELECT [
        coalesce(sr_type = 'Aircraft Noise Complaint', false),
        NOT EXISTS (SELECT 1 FROM sr_categories AS c WHERE c.sr_type = r.sr_type),
        latitude IS NULL AND longitude IS NULL,
        coalesce(status NOT IN ('Open', 'Completed'), true),
        community_area IS NULL
    ] AS meets
    FROM requests_raw AS r
)
SELECT
    rule_no, rule_name,
    count(*) FILTER (coalesce(meets[rule_no], list_contains(meets, true))) AS matched_rows,
    count(*) FILTER (list_position(meets, true) = rule_no OR (rule_no = 6 AND list_contains(meets, true)))
        AS first_rows,
    matched_rows / nullif(count(meets), 0) AS matched_share
FROM rules LEFT JOIN judged ON true
GROUP BY rule_no, rule_name
