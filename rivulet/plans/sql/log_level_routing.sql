WITH p AS (SELECT seq, line, split_part(line, ',', 1) AS level, split_part(line, ',', 2) AS txt,
                  strpos(line, ',') > 0 AS has_comma FROM log_lines)
SELECT seq,
       CASE WHEN has_comma AND lower(level) IN ('info', 'warn', 'error') THEN lower(level) ELSE 'main' END AS route,
       CASE WHEN has_comma AND lower(level) IN ('info', 'warn', 'error') THEN level || '_mysplit' || txt ELSE line END AS out
FROM p
