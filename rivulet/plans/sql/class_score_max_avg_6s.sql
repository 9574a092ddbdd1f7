WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT class_id, make_timestamp((epoch_us(event_time) // 6000000) * 6000000) AS window_start, make_timestamp((epoch_us(event_time) // 6000000 + 1) * 6000000) AS window_end, CASE WHEN avg(score) IS NULL THEN NULL ELSE greatest(avg(score), 0.0) END AS result
FROM sc GROUP BY 1, 2, 3
