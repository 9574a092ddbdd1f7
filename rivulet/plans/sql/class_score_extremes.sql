WITH sc AS (SELECT * FROM score_events QUALIFY row_number() OVER (PARTITION BY arrival_seq ORDER BY event_time) = 1)
SELECT class_id, sum(score) AS score_sum, min(score) AS score_min, max(score) AS score_max,
       arg_min(student, (score, arrival_seq)) AS min_student,
       arg_max(student, (score, -arrival_seq)) AS max_student
FROM sc WHERE score IS NOT NULL GROUP BY class_id
