WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1), t0 AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS wm,
         (epoch_us(event_time) // 10000000) * 10000000 AS ws_us
  FROM sc),
t AS (
  SELECT *, ws_us + 10000000 - 1000 AS last_us,
         CASE WHEN wm IS NULL OR epoch_us(wm) < ws_us + 10000000 - 1000 THEN 'on_time'
              WHEN epoch_us(wm) < ws_us + 10000000 - 1000 + 5000000 THEN 'late_accepted'
              ELSE 'expired' END AS tag
  FROM t0),
o AS (SELECT class_id, ws_us, count(*) AS n0, sum(score) AS s0 FROM t WHERE tag = 'on_time' GROUP BY 1, 2),
l AS (SELECT class_id, ws_us, arrival_seq, score,
             row_number() OVER (PARTITION BY class_id, ws_us ORDER BY arrival_seq) AS k,
             sum(score) OVER (PARTITION BY class_id, ws_us ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sk
      FROM t WHERE tag = 'late_accepted')
SELECT class_id, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 10000000) AS window_end,
       1 AS firing, n0 AS row_count, s0 AS score_sum FROM o
UNION ALL
SELECT l.class_id, make_timestamp(l.ws_us), make_timestamp(l.ws_us + 10000000),
       CAST(l.k + CASE WHEN o.n0 IS NULL THEN 0 ELSE 1 END AS INTEGER),
       coalesce(o.n0, 0) + l.k,
       CASE WHEN o.s0 IS NULL THEN l.sk WHEN l.sk IS NULL THEN o.s0 ELSE o.s0 + l.sk END
FROM l LEFT JOIN o USING (class_id, ws_us)
