WITH
lines AS (SELECT {{csv_fields}} AS f FROM request_csv_lines WHERE line_no > 1),
fields AS (SELECT generate_subscripts(f, 1) AS column_no, unnest(f) AS field FROM lines WHERE len(f) = 19),
counts AS (
    SELECT
        column_no::INT AS column_no, count(field) AS filled_values,
        count(*) FILTER (regexp_full_match(field, '-?\d+')) AS integer_values,
        count(*) FILTER (regexp_full_match(field, '-?\d+(\.\d+)?')) AS decimal_values,
        count({{read_timestamp(field)}}) AS timestamp_values
    FROM range(1, 20) AS positions (column_no) LEFT JOIN fields USING (column_no)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN filled_values = 0 THEN 'text'
        WHEN integer_values >= 0.95 * filled_values THEN 'integer'
        WHEN decimal_values >= 0.95 * filled_values THEN 'decimal'
        WHEN timestamp_values >= 0.95 * filled_values THEN 'timestamp'
        ELSE 'text'
    END AS detected_type
FROM counts
