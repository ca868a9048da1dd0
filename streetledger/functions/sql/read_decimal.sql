CASE WHEN regexp_full_match($1, '-?\d+(\.\d+)?') THEN TRY_CAST($1 AS DOUBLE) END
