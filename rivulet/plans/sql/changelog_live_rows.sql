WITH p AS (SELECT seq, line, string_split(line, '|') AS f FROM changelog_lines),
v AS (SELECT seq, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS score, CASE WHEN f[1] = 'INSERT' THEN 1 ELSE -1 END AS sign
      FROM p
      WHERE len(f) >= 3 AND f[1] IN ('INSERT', 'DELETE') AND regexp_full_match(f[3], '[+-]?[0-9]+')
            AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
s AS (SELECT *, sum(sign) OVER (PARTITION BY name, score ORDER BY seq) AS n FROM v)
SELECT name, score, (arg_max(n, seq) - least(0, min(n)))::BIGINT AS copies
FROM s GROUP BY name, score HAVING copies > 0
