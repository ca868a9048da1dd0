SELECT *, floor(latitude * 200)::BIGINT AS cell_y, floor(longitude * 200)::BIGINT AS cell_x
FROM request_history
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
