WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, epoch_ms(event_time) AS epoch_ms, epoch_us(event_time) // 1000000 AS epoch_s,
       strftime(make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000), '%Y-%m-%d %H:%M:%S') AS hour_start
FROM ev
