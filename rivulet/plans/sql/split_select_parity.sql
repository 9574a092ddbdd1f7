WITH ev AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_seq) = 1)
SELECT event_id, amount_cents, ['even'] AS tags FROM ev WHERE amount_cents % 2 = 0
