WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT class_id, avg(score) AS avg_score,
       CAST((epoch_us(event_time) // 1000000) * 1000 AS VARCHAR) || '_' || CAST((epoch_us(event_time) // 1000000 + 1) * 1000 AS VARCHAR) AS window_label
FROM sc GROUP BY 1, 3
