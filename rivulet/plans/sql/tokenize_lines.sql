SELECT seq, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT seq, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS toks FROM log_lines)
