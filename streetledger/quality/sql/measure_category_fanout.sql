SELECT
    sr_type, count(*) AS catalogue_rows, count(DISTINCT (sr_category, sr_subcategory)) AS pair_count,
    (SELECT count(*) FROM requests_raw AS r WHERE r.sr_type = c.sr_type) AS raw_rows,
    (SELECT count(DISTINCT sr_number) FROM requests_raw AS r WHERE r.sr_type = c.sr_type) AS request_count,
    (SELECT count(*) FROM requests_raw AS r JOIN sr_categories USING (sr_type) WHERE r.sr_type = c.sr_type)
        AS joined_rows,
    (
        SELECT count(*) / nullif(count(DISTINCT sr_number), 0)
        FROM requests_raw AS r JOIN sr_categories USING (sr_type)
        WHERE r.sr_type = c.sr_type
    ) AS inflation
FROM sr_categories AS c
WHERE sr_type IS NOT NULL
GROUP BY sr_type
