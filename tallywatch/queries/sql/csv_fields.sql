-- The fields of `raw_text`, unquoted; empty ones are null.
[nullif(if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field), '')
 FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)]
