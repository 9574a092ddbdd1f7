WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, arrival_seq,
       coalesce(event_time < max(event_time) OVER (ORDER BY arrival_seq, event_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
FROM ev
