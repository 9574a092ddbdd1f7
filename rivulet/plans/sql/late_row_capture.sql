WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1), t0 AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 3 SECOND AS wm,
         (epoch_us(event_time) // 10000000) * 10000000 AS ws_us
  FROM sc),
t AS (
  SELECT *, ws_us + 10000000 - 1000 AS last_us,
         CASE WHEN wm IS NULL OR epoch_us(wm) < ws_us + 10000000 - 1000 THEN 'on_time'
              WHEN epoch_us(wm) < ws_us + 10000000 - 1000 + 5000000 THEN 'late_accepted'
              ELSE 'expired' END AS tag
  FROM t0)
SELECT arrival_seq, class_id, event_time AT TIME ZONE 'UTC' AS event_time, score,
       make_timestamp(ws_us) AS window_start, wm AT TIME ZONE 'UTC' AS watermark
FROM t WHERE tag = 'expired'
