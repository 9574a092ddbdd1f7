WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, user_id,
       sum(coalesce(amount_cents, 0)) OVER (PARTITION BY user_id ORDER BY arrival_seq, event_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_cents
FROM ev
