WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1), p AS (
  SELECT arrival_seq, event_time,
         max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM sc)
SELECT arrival_seq, CASE WHEN prev_max IS NULL OR event_time >= prev_max
                         THEN (event_time - INTERVAL 3 SECOND) AT TIME ZONE 'UTC' END AS watermark
FROM p
