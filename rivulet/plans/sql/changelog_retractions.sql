WITH p AS (
  SELECT seq, line, string_split(line, '|') AS f FROM changelog_lines),
v AS (
  SELECT seq, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS score,
         CASE WHEN f[1] = 'INSERT' THEN 1 ELSE -1 END AS sign
  FROM p
  WHERE len(f) >= 3 AND f[1] IN ('INSERT', 'DELETE') AND regexp_full_match(f[3], '[+-]?[0-9]+')
        AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
r AS (
  SELECT seq, name, sign * score AS d, sign AS dn,
         sum(sign * score) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s1,
         sum(sign) OVER (PARTITION BY name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n1
  FROM v),
x AS (SELECT *, s1 - d AS s0, n1 - dn AS n0 FROM r),
y AS (SELECT *, (n0 > 0 AND n1 > 0 AND s0 = s1) AS unchanged FROM x)
SELECT seq, name, false AS is_add, s0::BIGINT AS total FROM y WHERE NOT unchanged AND n0 > 0
UNION ALL
SELECT seq, name, true, s1::BIGINT FROM y WHERE NOT unchanged AND n1 > 0
