-- Lower case after a letter, upper case elsewhere.
array_to_string([
    CASE WHEN i > 1 AND regexp_matches($1[i - 1], '\pL') THEN lower($1[i]) ELSE upper($1[i]) END
    FOR i IN range(1, length($1) + 2)
], '')
