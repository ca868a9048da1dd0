SELECT * FROM requests_raw
QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY last_modified_date DESC NULLS LAST, {{least_row}}) = 1
