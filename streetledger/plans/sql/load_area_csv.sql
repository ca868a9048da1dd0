WITH
lines AS (SELECT line_no, {{csv_fields}} AS f FROM lookup_csv_lines WHERE file_name = 'areas.csv'),
texts AS (
    SELECT
        lines.f[list_position(header.f, 'AREA_NUMBE')] AS area_text,
        lines.f[list_position(header.f, 'COMMUNITY')] AS community
    FROM lines JOIN lines AS header ON header.line_no = 1 AND len(lines.f) = len(header.f)
    WHERE lines.line_no <> 1 AND list_has_all(header.f, ['AREA_NUMBE', 'COMMUNITY'])
)
SELECT {{read_integer(area_text)}} AS area_numbe, community FROM texts WHERE area_numbe IS NOT NULL
