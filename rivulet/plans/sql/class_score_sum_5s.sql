WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT class_id, make_timestamp((epoch_us(event_time) // 5000000) * 5000000) AS window_start, make_timestamp((epoch_us(event_time) // 5000000 + 1) * 5000000) AS window_end, sum(score) AS score_sum FROM sc GROUP BY 1, 2, 3
