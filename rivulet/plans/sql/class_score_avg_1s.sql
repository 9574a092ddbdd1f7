WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT class_id, make_timestamp((epoch_us(event_time) // 1000000) * 1000000) AS window_start, make_timestamp((epoch_us(event_time) // 1000000 + 1) * 1000000) AS window_end, avg(score) AS avg_score FROM sc GROUP BY 1, 2, 3
