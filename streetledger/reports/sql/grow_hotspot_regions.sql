WITH RECURSIVE
busy AS (
    SELECT cell_y, cell_x, count(DISTINCT sr_number) AS request_count FROM ({{history_on_map}})
    GROUP BY cell_y, cell_x
    QUALIFY request_count * count(*) OVER () >= 2 * sum(request_count) OVER ()
),
reached (from_y, from_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM busy
    UNION
    SELECT from_y, from_x, busy.cell_y, busy.cell_x
    FROM reached JOIN busy ON abs(reached.cell_y - busy.cell_y) <= 1 AND abs(reached.cell_x - busy.cell_x) <= 1
),
labelled AS (
    SELECT cell_y, cell_x, request_count, from_y AS region_y, from_x AS region_x
    FROM busy JOIN reached USING (cell_y, cell_x)
    QUALIFY row_number() OVER (PARTITION BY cell_y, cell_x ORDER BY from_y, from_x) = 1
)
SELECT *, count(*) OVER region AS region_cells, (sum(request_count) OVER region)::BIGINT AS region_requests
FROM labelled
WINDOW region AS (PARTITION BY region_y, region_x)
