WITH p AS (SELECT seq, string_split(line, '|') AS f FROM changelog_lines),
q AS (SELECT seq, f[3] AS score_text,
             CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS score
      FROM p WHERE len(f) >= 3)
SELECT seq, score_text, score, CAST(score AS VARCHAR) AS back FROM q
