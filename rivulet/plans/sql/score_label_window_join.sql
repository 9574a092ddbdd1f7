WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT sc.class_id, make_timestamp((epoch_us(sc.event_time) // 5000000) * 5000000) AS window_start,
       sc.arrival_seq, sc.student, sc.score, l.label, l.event_time AT TIME ZONE 'UTC' AS label_time
FROM sc JOIN class_labels l
  ON sc.class_id = l.class_id AND epoch_us(sc.event_time) // 5000000 = epoch_us(l.event_time) // 5000000
