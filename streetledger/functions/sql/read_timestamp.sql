CASE
    WHEN regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?') AND $1 >= '0001'
        THEN TRY_CAST(left($1, 26) AS TIMESTAMP)
END
