-- Upper case at the start and after white space or punctuation, lower case elsewhere.
array_to_string([
    CASE
        WHEN i = 1 OR regexp_matches($1[i - 1], '[\s\pZ\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]') THEN upper($1[i])
        ELSE lower($1[i])
    END
    FOR i IN range(1, length($1) + 2)
], '')
