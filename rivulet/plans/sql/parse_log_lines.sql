WITH f AS (SELECT seq, line, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM log_lines)
SELECT seq, fields[1] AS level, fields[2] AS message FROM f WHERE line <> '' AND len(fields) >= 2
