-- records is null unless the body is a complete JSON array of objects.
SELECT
    * EXCLUDE (elements),
    CASE WHEN len([e FOR e IN elements IF json_type(e) <> 'OBJECT']) = 0 THEN elements END AS records
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elements
    FROM request_pages
)
