nullif(upper(trim(regexp_replace($1, ' +', ' ', 'g'), ' ')), '')
