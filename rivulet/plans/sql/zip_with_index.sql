WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, row_number() OVER (ORDER BY arrival_seq, event_id) - 1 AS idx FROM ev
