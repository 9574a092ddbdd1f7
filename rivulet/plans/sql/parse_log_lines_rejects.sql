WITH f AS (SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM log_lines)
SELECT seq, line FROM f WHERE NOT (line <> '' AND len(fields) >= 2)
