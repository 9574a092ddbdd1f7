WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT arrival_seq, (max(event_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     - INTERVAL 3 SECOND) AT TIME ZONE 'UTC' AS watermark
FROM sc
