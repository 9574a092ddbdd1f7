WITH p AS (SELECT seq, line, string_split(line, '|') AS f FROM changelog_lines)
SELECT seq, line FROM p
WHERE NOT (len(f) >= 3 AND f[1] IN ('INSERT', 'DELETE') AND regexp_full_match(f[3], '[+-]?[0-9]+')
           AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL)
